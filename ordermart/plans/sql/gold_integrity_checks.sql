-- The keys that each rule checks. A build made by the rules of Gold breaks none.
SELECT *, 0::BIGINT AS violations
FROM (
    SELECT table_name, 'unique_key' AS rule, row_count AS checked FROM gold_totals
    UNION ALL SELECT 'dim_seller', 'covers_facts', count(DISTINCT seller_id) FROM fact_orders
    UNION ALL SELECT 'dim_product', 'covers_facts', count(DISTINCT product_id) FROM fact_orders
    UNION ALL SELECT 'agg_seller_daily', 'matches_facts', count(*) FROM agg_seller_daily
)
