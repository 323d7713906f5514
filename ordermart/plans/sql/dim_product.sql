-- Each product as described on its earliest order, with its mean price worked out in whole millionths.
SELECT product_id, product_name, category, seller_id,
       (sign(micros) * ((abs(micros) + orders * 5000) // (orders * 10000)))::DOUBLE / 100 AS base_price
FROM (
    SELECT *,
           sum((unit_price::DECIMAL(28, 6) * 1000000)::HUGEINT) OVER (PARTITION BY product_id) AS micros,
           count(*) OVER (PARTITION BY product_id) AS orders
    FROM silver_orders
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_ts NULLS FIRST, order_id) = 1
)
