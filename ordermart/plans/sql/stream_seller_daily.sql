-- The daily aggregate of the topic's events alone.
-- given: bronze_rows = bronze_ingest
SELECT * FROM agg_seller_daily
