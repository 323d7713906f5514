-- Each order's latest version by instant, against its greatest time text.
SELECT order_id, event_ts, event_time, status, seller_id, total_amount,
       max(event_ts) OVER (PARTITION BY order_id) AS text_event_ts,
       text_event_ts IS DISTINCT FROM event_ts AS differs,
       count(*) OVER (PARTITION BY order_id) AS deliveries
FROM ranked_versions
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, recency) = 1
