-- The bars of the four charts, numbered from the tallest.
SELECT chart, (row_number() OVER (PARTITION BY chart ORDER BY value DESC, label))::INT AS position, label, value
FROM (
    SELECT 'orders_by_category' AS chart, category AS label, count(*)::DOUBLE AS value FROM fact_orders GROUP BY 2
    UNION ALL SELECT 'status_distribution', status, count(*) FROM fact_orders GROUP BY 2
    UNION ALL SELECT 'gmv_by_category', category, sum(total_amount::DECIMAL(28, 6))::DOUBLE FROM fact_orders GROUP BY 2
    UNION ALL SELECT 'top_sellers', seller_id, sum(total_gmv::DECIMAL(28, 6))::DOUBLE FROM agg_seller_daily GROUP BY 2
)
QUALIFY chart <> 'top_sellers' OR position <= 10
