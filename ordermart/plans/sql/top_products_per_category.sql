-- The ten products with the highest GMV in each category.
SELECT s.category, (row_number() OVER (PARTITION BY s.category ORDER BY gmv DESC, product_id))::INT AS position,
       product_id, product_name, orders, units, gmv
FROM (
    SELECT category, product_id, count(*) AS orders, sum(quantity)::BIGINT AS units,
           round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS gmv
    FROM fact_orders
    GROUP BY ALL
) s
JOIN dim_product USING (product_id)
QUALIFY position <= 10
