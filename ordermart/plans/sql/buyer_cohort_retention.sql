-- The buyers of each weekly cohort who order in each later week.
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       max(count(DISTINCT buyer_id)) OVER (PARTITION BY cohort_week) AS cohort_buyers,
       count(DISTINCT buyer_id) AS active_buyers, active_buyers / cohort_buyers AS retention, sum(total_amount) AS gmv
FROM (
    SELECT *, date_trunc('week', order_date)::DATE AS week, min(week) OVER (PARTITION BY buyer_id) AS cohort_week
    FROM fact_orders
    WHERE buyer_id <> '' AND order_date IS NOT NULL
)
GROUP BY 1, 2
