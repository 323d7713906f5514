-- The daily aggregate with its sellers' attributes.
SELECT d.*, s.seller_name, s.city AS seller_home_city, s.category AS seller_category,
       s.registered_at AS seller_registered_at
FROM agg_seller_daily d
LEFT JOIN dim_seller s ON s.seller_id = d.seller_id
