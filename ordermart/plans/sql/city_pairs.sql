-- Orders and GMV from each seller city to each buyer city.
SELECT seller_city, buyer_city, count(*) AS orders, sum(total_amount) AS gmv, avg(is_cancelled::INT) AS cancel_rate
FROM fact_orders
GROUP BY ALL
