-- Each buyer's placements, cut wherever more than 30 minutes pass.
SELECT buyer_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS placements
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY buyer_id ORDER BY event_time) AS session
    FROM (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY buyer_id ORDER BY event_time)
                               + INTERVAL 30 MINUTES AS opens
        FROM (SELECT DISTINCT buyer_id, order_id, event_time FROM timed_bronze WHERE status = 'CREATED')
        WHERE buyer_id <> '' AND order_id <> '' AND event_time IS NOT NULL
    )
)
GROUP BY buyer_id, session
