-- The messages that cannot be decoded, and why.
SELECT message_id, msg_key, payload, if(shape = 'object', 'wrong_type', shape) AS reason,
       coalesce(misfits, []) AS bad_fields
FROM parsed_messages
LEFT JOIN (
    SELECT message_id, list(field_name ORDER BY field_name) AS misfits
    FROM message_fields
    WHERE json_type NOT IN (declared_type, 'null')
       OR (field_name = 'quantity' AND (number <> floor(number) OR number NOT BETWEEN -2147483648 AND 2147483647))
    GROUP BY message_id
) USING (message_id)
WHERE shape <> 'object' OR misfits IS NOT NULL
