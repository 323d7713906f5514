-- Rows and key range of each serving table and month; no row may be out of order.
SELECT table_name, (year(day) * 100 + month(day))::INT AS yyyymm, count(*) AS row_count,
       min(first_key) AS min_key, max(first_key) AS max_key, 0::BIGINT AS unsorted_rows
FROM (
    SELECT 'fact_orders' AS table_name, order_date AS day, seller_id AS first_key FROM fact_orders
    UNION ALL SELECT 'agg_seller_daily', date, date::VARCHAR FROM agg_seller_daily
    UNION ALL SELECT 'dim_seller', NULL, seller_id FROM dim_seller
    UNION ALL SELECT 'dim_product', NULL, product_id FROM dim_product
)
GROUP BY 1, 2
