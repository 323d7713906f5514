-- Each created order with its first delivery or cancellation within 72 hours.
SELECT created.order_id, created_at, closing.event_time AS closed_at,
       coalesce(lower(closing.status),
                if(created_at + INTERVAL 72 HOURS < TIMESTAMP '2026-03-30', 'overdue', 'pending')) AS outcome
FROM (SELECT order_id, created_at FROM order_lifecycle WHERE created_at IS NOT NULL) created
LEFT JOIN timed_bronze closing
    ON closing.order_id = created.order_id AND closing.status IN ('DELIVERED', 'CANCELLED')
   AND closing.event_time BETWEEN created_at AND created_at + INTERVAL 72 HOURS
QUALIFY row_number() OVER (PARTITION BY created.order_id ORDER BY closing.event_time, closing.status = 'DELIVERED') = 1
