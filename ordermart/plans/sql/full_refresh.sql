-- The rows of every stored table after a refresh.
SELECT 'bronze' AS layer, 'orders' AS table_name, count(*) AS row_count FROM bronze_rows
UNION ALL SELECT 'silver', 'orders', count(*) FROM silver_orders
UNION ALL SELECT unnest(['gold', 'serving']), table_name, row_count FROM gold_totals
