-- The rows that Silver is built from. Other files put their own choice in its place.
SELECT * FROM bronze_orders
