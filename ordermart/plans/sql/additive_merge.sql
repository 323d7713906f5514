-- The sums of all increments per day, seller and category, without keys that net to zero.
SELECT * FROM (
    SELECT sales_date, seller_id, category,
           coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
           coalesce(sum(total_gmv::DECIMAL(28, 6)), 0)::DOUBLE AS total_gmv,
           coalesce(sum(cancelled_orders), 0)::BIGINT AS cancelled_orders
    FROM seller_daily_loads
    GROUP BY ALL
)
WHERE total_orders <> 0 OR total_gmv <> 0 OR cancelled_orders <> 0
