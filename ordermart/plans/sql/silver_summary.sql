-- Headline figures over all of Silver.
SELECT count(*) AS total_orders,
       count(*) FILTER (dq_flag = 'GOOD') AS good_rows,
       count(*) FILTER (dq_flag = 'BAD') AS bad_rows,
       count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT seller_id) AS unique_sellers,
       count(DISTINCT category) AS categories,
       round(sum(total_amount::DECIMAL(28, 6)), 2)::DOUBLE AS total_gmv,
       count(*) FILTER (is_cancelled) AS cancelled,
       min(event_ts) AS earliest,
       max(event_ts) AS latest
FROM silver_orders
