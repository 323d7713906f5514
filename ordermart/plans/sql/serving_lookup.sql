-- A week of facts, a fortnight of the busiest seller's facts, and a month of the daily aggregate.
SELECT 'week_orders' AS lookup, date, seller_id, category, order_id, event_ts, 1::BIGINT AS orders,
       total_amount AS amount
FROM serving_reload WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22'
UNION ALL
SELECT 'seller_orders', date, seller_id, category, order_id, event_ts, 1, total_amount
FROM serving_reload
WHERE date BETWEEN DATE '2026-02-22' AND DATE '2026-03-07'
  AND seller_id = (SELECT seller_id FROM fact_orders GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1)
UNION ALL
SELECT 'month_daily', date, seller_id, category, NULL, NULL, total_orders, total_gmv
FROM agg_seller_daily WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
