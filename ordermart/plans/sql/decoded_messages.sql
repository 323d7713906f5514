-- The decodable messages as Bronze rows, with their ids.
SELECT message_id,
       event ->> 'order_id' AS order_id, event ->> 'buyer_id' AS buyer_id, event ->> 'seller_id' AS seller_id,
       event ->> 'seller_name' AS seller_name, event ->> 'seller_city' AS seller_city,
       event ->> 'product_id' AS product_id, event ->> 'product_name' AS product_name, event ->> 'category' AS category,
       try_cast(try_cast(event ->> 'quantity' AS DOUBLE) AS INT) AS quantity,
       try_cast(event ->> 'unit_price' AS DOUBLE) AS unit_price,
       try_cast(event ->> 'total_amount' AS DOUBLE) AS total_amount,
       event ->> 'status' AS status, event ->> 'buyer_city' AS buyer_city, event ->> 'event_ts' AS event_ts,
       strftime(broker_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
       coalesce(try_cast(regexp_extract(event_ts, '^\d{4}-\d\d-\d\d') AS DATE), broker_ts::DATE) AS date
FROM parsed_messages
WHERE message_id NOT IN (SELECT message_id FROM dead_letters)
