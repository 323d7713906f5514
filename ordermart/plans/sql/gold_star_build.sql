-- The GMV of the daily aggregate and the size of each Gold table.
SELECT (SELECT sum(total_gmv::DECIMAL(28, 2))::DOUBLE FROM agg_seller_daily) AS total_gmv,
       (SELECT count(*) FROM dim_seller) AS sellers,
       (SELECT count(*) FROM dim_product) AS products,
       (SELECT count(*) FROM fact_orders) AS fact_rows,
       (SELECT count(*) FROM agg_seller_daily) AS daily_rows
