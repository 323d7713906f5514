-- Each product with the attributes of the seller recorded for it.
SELECT p.*, s.seller_name, s.city AS seller_home_city, s.category AS seller_category,
       s.registered_at AS seller_registered_at
FROM dim_product p
LEFT JOIN dim_seller s ON s.seller_id = p.seller_id
