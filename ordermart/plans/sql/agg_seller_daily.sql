-- Orders, GMV and cancellations per day, seller and category.
SELECT order_date AS date, seller_id, category,
       count(*) AS total_orders,
       round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total_gmv,
       count(*) FILTER (is_cancelled) AS cancelled_orders
FROM fact_orders
GROUP BY ALL
