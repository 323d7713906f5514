-- Each flow with its share of the seller city's orders and the flow back.
SELECT flow.*, flow.orders / sum(flow.orders) OVER (PARTITION BY flow.seller_city) AS outbound_share,
       coalesce(back.gmv, 0) AS reverse_gmv
FROM city_pairs flow
LEFT JOIN city_pairs back ON back.seller_city = flow.buyer_city AND back.buyer_city = flow.seller_city
