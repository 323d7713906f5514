-- The record counts after each of the three layers is stored.
SELECT moment, table_name, built_in <= step AS is_present, if(built_in <= step, rows_held, 0) AS row_count,
       if(table_name = 'silver', nullif((SELECT count(*) FROM bronze_rows) - row_count, 0), NULL) AS removed_rows
FROM (
    SELECT *, unnest(['after_bronze', 'after_silver', 'after_gold']) AS moment, unnest([1, 2, 3]) AS step
    FROM (
        SELECT 'bronze' AS table_name, 1 AS built_in, count(*) AS rows_held FROM bronze_rows
        UNION ALL SELECT 'silver', 2, count(*) FROM silver_orders
        UNION ALL SELECT table_name, 3, row_count FROM gold_totals
    )
)
