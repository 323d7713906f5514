-- Each decodable message, completed from the registry.
SELECT e.message_id, e.order_id, e.seller_id, r.seller_id IS NOT NULL AS is_registered,
       coalesce(e.seller_name, r.seller_name, 'Unknown') AS seller_name,
       coalesce(e.seller_city, r.city, 'Unknown') AS seller_city, r.registered_at
FROM decoded_messages e
LEFT JOIN upsert_by_version r ON r.seller_id = e.seller_id
