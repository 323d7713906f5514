-- Where each message goes when only valid, decodable ones reach Bronze.
SELECT v.message_id, if(d.message_id IS NULL, 'dead_letter', 'bronze') AS route, d.order_id, d.date,
       if(v.is_valid AND d.message_id IS NULL, ['$: undecodable'], v.errors) AS errors
FROM validate_events v
LEFT JOIN decoded_messages d ON d.message_id = if(v.is_valid, v.message_id, NULL)
