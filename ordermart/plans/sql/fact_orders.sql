-- The orders that pass the quality flag.
SELECT * EXCLUDE (seller_name, product_name, ingested_at, dq_flag, buyer_city, seller_city), buyer_city, seller_city
FROM silver_orders
WHERE dq_flag = 'GOOD'
