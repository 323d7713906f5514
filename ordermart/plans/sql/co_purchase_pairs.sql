-- The product pairs with three or more common buyers, by brute force.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT buyer_id) FROM baskets) / (a.buyers * b.buyers) AS lift
FROM baskets a JOIN baskets b ON a.buyer_id = b.buyer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 3
