-- What each date and category folder of Silver holds.
SELECT order_date, category, count(*) AS orders, count(*) FILTER (dq_flag = 'BAD') AS bad_orders,
       round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS gmv
FROM silver_orders
GROUP BY ALL
