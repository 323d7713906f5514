-- The rows of both dimensions in one shape.
SELECT 'dim_seller' AS table_name, seller_id, NULL::VARCHAR AS product_id, seller_name, NULL::VARCHAR AS product_name,
       city, category, registered_at, NULL::DOUBLE AS base_price
FROM dim_seller
UNION ALL
SELECT 'dim_product', seller_id, product_id, NULL, product_name, NULL, category, NULL, base_price FROM dim_product
