-- The orders with an odd price or an odd amount.
SELECT order_id, product_id, quantity, unit_price, total_amount, usual_micros / 1e6 AS median_price,
       coalesce(micros > 3 * usual_micros OR 3 * micros < usual_micros, false) AS odd_price,
       abs(total_amount::DECIMAL(28, 6) - quantity * unit_price::DECIMAL(28, 6)) > 0.01 AS odd_amount
FROM (
    SELECT *, (unit_price::DECIMAL(28, 6) * 1000000)::BIGINT AS micros,
           if(count(product_id) OVER same_product >= 5, median(micros) OVER same_product, NULL) AS usual_micros
    FROM fact_orders
    WHERE unit_price > 0 AND total_amount > 0
    WINDOW same_product AS (PARTITION BY product_id)
)
WHERE odd_price OR odd_amount
