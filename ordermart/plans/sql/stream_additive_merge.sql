-- The same sums with all categories folded together.
SELECT * FROM (
    SELECT sales_date, seller_id,
           sum(total_orders)::BIGINT AS total_orders,
           sum(total_gmv::DECIMAL(28, 6))::DOUBLE AS total_gmv,
           sum(cancelled_orders)::BIGINT AS cancelled_orders
    FROM additive_merge
    GROUP BY ALL
)
WHERE total_orders <> 0 OR total_gmv <> 0 OR cancelled_orders <> 0
