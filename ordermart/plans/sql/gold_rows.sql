-- Every row of every Gold table, with its key and contents as text.
SELECT 'fact_orders' AS table_name, json_array(order_id) AS key, to_json(f) AS contents FROM fact_orders f
UNION ALL SELECT 'dim_seller', json_array(seller_id), to_json(s) FROM dim_seller s
UNION ALL SELECT 'dim_product', json_array(product_id), to_json(p) FROM dim_product p
UNION ALL SELECT 'agg_seller_daily', json_array(date, seller_id, category), to_json(d) FROM agg_seller_daily d
