-- Every seller's figures, sellers without facts included.
SELECT seller_id, seller_name, count(order_id) AS orders, coalesce(sum(total_amount), 0) AS gmv,
       coalesce(sum(total_amount) FILTER (NOT is_cancelled), 0) AS net_gmv, avg(is_cancelled::INT) AS cancel_rate,
       count(DISTINCT nullif(buyer_id, '')) AS buyers,
       count(DISTINCT nullif(buyer_id, '')) FILTER (buyer_orders >= 2) AS repeat_buyers,
       median(total_amount) AS median_amount, max(order_date) AS last_order_date
FROM dim_seller
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY seller_id, buyer_id) AS buyer_orders FROM fact_orders)
    USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id, seller_name
