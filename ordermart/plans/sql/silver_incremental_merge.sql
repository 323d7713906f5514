-- For each order on the topic, its winning version before and after the topic is ingested.
SELECT later.order_id,
       CASE WHEN earlier.order_id IS NULL THEN 'insert'
            WHEN later IS DISTINCT FROM earlier THEN 'update' ELSE 'keep' END AS action,
       if(earlier.order_id IS NULL, NULL, coalesce(earlier.status, 'UNKNOWN')) AS old_status,
       coalesce(later.status, 'UNKNOWN') AS status,
       later.seller_id,
       coalesce(later.total_amount, 0) AS total_amount,
       later.event_time AS event_ts,
       if(later.defect IS NULL, 'GOOD', 'BAD') AS dq_flag
FROM combined_winners later
LEFT JOIN ranked_versions earlier ON earlier.order_id = later.order_id AND earlier.recency = 1
WHERE later.order_id IN (SELECT order_id FROM bronze_ingest)
