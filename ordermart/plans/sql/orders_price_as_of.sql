-- Each order with the listing in force at its time.
SELECT f.order_id, f.product_id, f.event_ts, f.unit_price, p.load_id, p.base_price AS list_price,
       if(p.base_price > 0, f.unit_price / p.base_price, NULL) AS price_ratio
FROM fact_orders f
LEFT JOIN product_loads p ON p.product_id = f.product_id AND epoch_us(p.loaded_at) <= epoch_us(f.event_ts)
QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY p.loaded_at DESC, p.load_id DESC) = 1
