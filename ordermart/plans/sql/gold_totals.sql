-- The rows of each Gold table, and the GMV of the two that hold any.
SELECT 'fact_orders' AS table_name, count(*) AS row_count, sum(total_amount::DECIMAL(28, 6))::DOUBLE AS gmv
FROM fact_orders
UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'agg_seller_daily', count(*), sum(total_gmv::DECIMAL(28, 6))::DOUBLE FROM agg_seller_daily
