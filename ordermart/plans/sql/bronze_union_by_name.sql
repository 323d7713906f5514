-- Both layouts of Bronze as one table.
SELECT *, NULL::VARCHAR AS sales_channel, 'current' AS layout FROM bronze_orders
UNION ALL BY NAME
SELECT *, 'archive' AS layout FROM bronze_archive
