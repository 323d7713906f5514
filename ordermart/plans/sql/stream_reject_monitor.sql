-- Violations in one-hour windows that start every 15 minutes.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (errors = ['$: malformed']) AS malformed,
       invalid / messages AS invalid_share, invalid >= 3 AND 5 * invalid > messages AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, broker_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM topic_messages JOIN validate_events USING (message_id)
)
GROUP BY window_start
