-- The registry's inserts, with their version in UTC.
SELECT seller_id, seller_name, city, category, make_timestamp(epoch_us(registered_at)) AS registered_at, load_id
FROM seller_loads
