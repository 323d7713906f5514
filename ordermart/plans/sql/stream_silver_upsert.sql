-- Silver with each order's number of Bronze rows.
SELECT * FROM silver_orders
JOIN (SELECT order_id, count(*) AS deliveries FROM bronze_rows GROUP BY order_id) USING (order_id)
