-- The serving fact: fewer columns, a wider quantity and whole seconds.
SELECT order_id, buyer_id, seller_id, product_id, category, quantity::BIGINT AS quantity, unit_price, total_amount,
       status, date_trunc('second', event_ts) AS event_ts, order_date AS date
FROM fact_orders
