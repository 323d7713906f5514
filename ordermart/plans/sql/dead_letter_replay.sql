-- What comes of each invalid message once it is repaired and checked again.
SELECT message_id, is_valid AS recovered, errors,
       max(text) FILTER (is_valid AND field_name = 'order_id') AS order_id,
       max(text) FILTER (is_valid AND field_name = 'category') AS category,
       max(text) FILTER (is_valid AND field_name = 'status') AS status,
       max(number) FILTER (is_valid AND field_name = 'total_amount') AS total_amount
FROM repaired_verdicts LEFT JOIN repaired_fields USING (message_id)
WHERE message_id IN (SELECT message_id FROM validation_errors)
GROUP BY 1, 2, 3
