-- All products ranked by GMV, with cumulative GMV and share.
SELECT product_id, row_number() OVER ranking AS position, exact_gmv::DOUBLE AS gmv,
       (sum(exact_gmv) OVER ranking)::DOUBLE AS cumulative_gmv,
       cumulative_gmv / nullif(sum(exact_gmv) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT product_id, round(sum(total_amount::DECIMAL(28, 6)), 2) AS exact_gmv FROM fact_orders GROUP BY ALL)
WHERE product_id IS NOT NULL
WINDOW ranking AS (ORDER BY exact_gmv DESC, product_id)
