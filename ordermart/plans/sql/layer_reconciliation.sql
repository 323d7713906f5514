-- The fate of every Bronze row.
SELECT CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN recency = 1 THEN coalesce(defect, 'fact')
            WHEN best_copy = 1 THEN 'redelivered'
            ELSE 'superseded' END AS fate,
       count(*) AS bronze_rows, count(DISTINCT order_id) AS orders,
       round(sum(coalesce(total_amount, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS amount
FROM (
    SELECT *, min(recency) OVER (PARTITION BY order_id, buyer_id, seller_id, seller_name, seller_city, product_id,
                                              product_name, category, quantity, unit_price, total_amount, status,
                                              buyer_city, event_ts) AS best_copy
    FROM ranked_versions
)
GROUP BY fate
