-- The moves between neighbouring steps of each order.
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, median(seconds) AS median_seconds
FROM (
    SELECT order_id, lag(status) OVER in_time AS from_status, status AS to_status,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time)) / 1e6 AS seconds
    FROM (SELECT DISTINCT order_id, event_time, coalesce(status, 'UNKNOWN') AS status FROM timed_bronze)
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY order_id
        ORDER BY event_time,
                 list_position(['CREATED', 'CONFIRMED', 'DELIVERED', 'CANCELLED'], status) NULLS LAST, status)
)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
