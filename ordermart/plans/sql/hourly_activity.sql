-- Orders by status in each hour of the week.
SELECT weekday, week.order_hour, count(order_id) AS orders,
       count(*) FILTER (status = 'CREATED') AS created, count(*) FILTER (status = 'CONFIRMED') AS confirmed,
       count(*) FILTER (status = 'DELIVERED') AS delivered, count(*) FILTER (status = 'CANCELLED') AS cancelled,
       orders - created - confirmed - delivered - cancelled AS other_status, coalesce(sum(total_amount), 0) AS gmv
FROM (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS order_hour FROM range(168)) week
LEFT JOIN fact_orders f ON isodow(f.order_date) = weekday AND f.order_hour = week.order_hour
GROUP BY 1, 2
