-- One row per message and violation of the contract.
SELECT message_id, if(shape = 'malformed', '$: malformed', '$: type') AS error
FROM parsed_messages WHERE shape <> 'object'
UNION
SELECT message_id, '$: additionalProperties' FROM checked_fields WHERE declared_type IS NULL
UNION
SELECT message_id, '$: required ' || field_name
FROM (
    SELECT message_id,
           unnest(['order_id', 'buyer_id', 'seller_id', 'product_id', 'category', 'quantity', 'unit_price',
                   'total_amount', 'status', 'event_ts']) AS field_name
    FROM parsed_messages WHERE shape = 'object'
    EXCEPT SELECT message_id, field_name FROM checked_fields
)
UNION
SELECT message_id, '$.' || field_name || ': type' FROM checked_fields
WHERE json_type <> declared_type OR (field_name = 'quantity' AND number <> floor(number))
UNION
SELECT message_id, '$.' || field_name || ': minLength' FROM checked_fields
WHERE field_name IN ('order_id', 'buyer_id', 'seller_id', 'product_id') AND text = ''
UNION
SELECT message_id, '$.' || field_name || ': minimum' FROM checked_fields
WHERE declared_type = 'number' AND number < if(field_name = 'quantity', 1, 0)
UNION
SELECT message_id, '$.' || field_name || ': enum' FROM checked_fields
WHERE listed IS NOT NULL AND list_contains(listed, text) IS NOT TRUE
