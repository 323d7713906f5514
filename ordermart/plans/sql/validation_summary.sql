-- Valid and invalid messages per sender and overall.
SELECT grouping(msg_key) = 1 AS is_total, msg_key, count(*) AS total, count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (NOT is_valid) AS invalid, invalid / nullif(total, 0) AS invalid_share
FROM topic_messages JOIN validate_events USING (message_id)
GROUP BY ROLLUP (msg_key)
