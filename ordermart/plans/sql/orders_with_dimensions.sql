-- Each fact with its seller's and its product's attributes.
SELECT f.order_id, f.seller_id, f.product_id, f.category, f.unit_price, f.total_amount,
       s.seller_name, s.city AS seller_home_city, s.category AS seller_category,
       s.registered_at AS seller_registered_at,
       p.product_name, p.category AS product_category, p.seller_id AS product_seller_id, p.base_price
FROM fact_orders f
LEFT JOIN dim_seller s ON s.seller_id = f.seller_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
