-- Orders and GMV per category, largest first, then the total.
SELECT *, (row_number() OVER (ORDER BY is_total, gmv DESC, category))::INT AS position
FROM (
    SELECT grouping(category) = 1 AS is_total, coalesce(category, 'Total') AS category, count(*) AS orders,
           coalesce(round(sum(total_amount::DECIMAL(28, 6)), 2), 0)::DOUBLE AS gmv
    FROM fact_orders
    GROUP BY ROLLUP (category)
)
