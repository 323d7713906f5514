-- Bronze and one uncounted row of nulls, so that an empty table still lists its columns.
SELECT *, true AS is_row FROM bronze_orders
UNION ALL BY NAME
SELECT NULL::BOOLEAN AS is_row
