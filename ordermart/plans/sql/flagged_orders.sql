-- Each order whose latest version is BAD, with its latest GOOD version if it has one.
SELECT winner.order_id, winner.defect, winner.seller_id, winner.total_amount, winner.event_ts,
       good.seller_id AS good_seller_id, good.total_amount AS good_total_amount, good.event_ts AS good_event_ts
FROM ranked_versions winner
LEFT JOIN ranked_versions good ON good.order_id = winner.order_id AND good.defect IS NULL
WHERE winner.order_id IS NOT NULL AND winner.recency = 1 AND winner.defect IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY winner.order_id ORDER BY good.recency) = 1
