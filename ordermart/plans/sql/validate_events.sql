-- Each message with its sorted violations.
SELECT message_id, count(error) = 0 AS is_valid,
       coalesce(list(error ORDER BY error) FILTER (error IS NOT NULL), []) AS errors
FROM topic_messages LEFT JOIN validation_errors USING (message_id)
GROUP BY message_id
