-- The keys of the daily aggregate whose figures the topic's events change.
SELECT date, seller_id, category,
       CASE WHEN min(sign) = 1 THEN 'insert' WHEN max(sign) = -1 THEN 'delete' ELSE 'update' END AS action,
       sum(sign * total_orders)::BIGINT AS orders_delta,
       sum(sign * total_gmv::DECIMAL(28, 2))::DOUBLE AS gmv_delta,
       sum(sign * cancelled_orders)::BIGINT AS cancelled_delta
FROM (SELECT -1 AS sign, * FROM agg_seller_daily UNION ALL SELECT 1, * FROM topic_to_serving)
GROUP BY 1, 2, 3
HAVING orders_delta <> 0 OR gmv_delta <> 0 OR cancelled_delta <> 0
