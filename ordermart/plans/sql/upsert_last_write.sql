-- Each product's last insert.
SELECT product_id, product_name, category, seller_id, base_price, load_id
FROM product_loads
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC) = 1
