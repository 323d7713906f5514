-- Each seller as described on its earliest order.
SELECT seller_id, seller_name, seller_city AS city, category,
       min(event_ts) OVER (PARTITION BY seller_id) AS registered_at
FROM silver_orders
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY event_ts NULLS FIRST, order_id) = 1
