-- Each category's daily GMV over the calendar.
SELECT *,
       sum(gmv) OVER (by_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7 AS gmv_7d_mean,
       sum(gmv) OVER by_date AS running_gmv,
       gmv / nullif(sum(gmv) OVER (by_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0)
           AS week_ratio
FROM (SELECT category, order_date, count(*) AS orders, sum(total_amount) AS gmv FROM fact_orders GROUP BY ALL)
WHERE order_date IS NOT NULL
WINDOW by_date AS (PARTITION BY category ORDER BY order_date)
