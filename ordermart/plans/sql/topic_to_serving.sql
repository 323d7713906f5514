-- The daily aggregate once the topic is ingested onto existing Bronze.
-- given: bronze_rows = combined_bronze
SELECT * FROM agg_seller_daily
