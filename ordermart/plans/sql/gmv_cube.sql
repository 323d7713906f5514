-- Orders, GMV and sellers for every subset of four dimensions.
SELECT grouping(yyyymm, category, status, buyer_city)::INT AS rolled_up, yyyymm, category, status, buyer_city,
       count(*) AS orders, sum(total_amount) AS gmv, count(DISTINCT seller_id) AS sellers
FROM (SELECT *, (year(order_date) * 100 + month(order_date))::INT AS yyyymm FROM fact_orders)
GROUP BY CUBE (yyyymm, category, status, buyer_city)
HAVING count(*) > 0
