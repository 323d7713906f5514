-- The products that each buyer kept, with each product's number of buyers.
SELECT buyer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
FROM fact_orders
WHERE NOT is_cancelled AND buyer_id <> '' AND product_id <> ''
GROUP BY buyer_id, product_id
