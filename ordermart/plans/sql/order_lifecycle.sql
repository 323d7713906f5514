-- When each order first reached each status.
SELECT order_id,
       min(event_time) FILTER (status = 'CREATED') AS created_at,
       min(event_time) FILTER (status = 'CONFIRMED') AS confirmed_at,
       min(event_time) FILTER (status = 'DELIVERED') AS delivered_at,
       min(event_time) FILTER (status = 'CANCELLED') AS cancelled_at,
       (epoch_us(confirmed_at) - epoch_us(created_at)) / 1e6 AS seconds_to_confirm,
       (epoch_us(delivered_at) - epoch_us(created_at)) / 1e6 AS seconds_to_deliver,
       CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled' WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN confirmed_at IS NOT NULL THEN 'confirmed' WHEN created_at IS NOT NULL THEN 'created'
            ELSE 'unknown' END AS stage
FROM timed_bronze
WHERE order_id IS NOT NULL
GROUP BY order_id
