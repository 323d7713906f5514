-- Each day's first report against the final one. A version was in the first report of its date if
-- it had arrived by that midnight and no later version had.
SELECT order_date, count(first_amount) AS first_orders, count(final_amount) AS final_orders,
       count(*) - count(first_amount) AS orders_added, count(*) - count(final_amount) AS orders_removed,
       coalesce(round(sum(first_amount::DECIMAL(28, 6)), 2), 0)::DOUBLE AS first_gmv,
       coalesce(round(sum(final_amount::DECIMAL(28, 6)), 2), 0)::DOUBLE AS final_gmv
FROM (
    SELECT order_id, event_time::DATE AS order_date, coalesce(total_amount, 0) AS first_amount
    FROM ranked_versions v
    WHERE order_id IS NOT NULL AND defect IS NULL AND ingest_time::DATE <= event_time::DATE
      AND NOT EXISTS (SELECT 1 FROM ranked_versions later
                      WHERE later.order_id = v.order_id AND later.recency < v.recency
                        AND later.ingest_time::DATE <= v.event_time::DATE)
)
FULL JOIN (SELECT order_id, order_date, total_amount AS final_amount FROM fact_orders WHERE order_date IS NOT NULL)
USING (order_id, order_date)
GROUP BY order_date
