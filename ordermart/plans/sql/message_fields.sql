-- One row per top-level key of each object payload, with its value and the type declared for it.
SELECT message_id, msg_key, broker_ts, entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       if(json_type = 'string', entry.value ->> '$', NULL) AS text,
       if(json_type = 'number', try_cast(entry.value ->> '$' AS DOUBLE), NULL) AS number,
       CASE WHEN entry.key IN ('quantity', 'unit_price', 'total_amount') THEN 'number'
            WHEN entry.key IN ('order_id', 'buyer_id', 'seller_id', 'seller_name', 'seller_city', 'product_id',
                               'product_name', 'category', 'status', 'buyer_city', 'event_ts')
            THEN 'string' END AS declared_type,
       CASE entry.key
            WHEN 'category' THEN ['Electronics', 'Fashion', 'Grocery', 'Home & Kitchen', 'Books', 'Health', 'Sports']
            WHEN 'status' THEN ['CREATED', 'CONFIRMED', 'CANCELLED', 'DELIVERED'] END AS listed
FROM parsed_messages, json_each(event) entry
