-- What each date folder holds once the topic is drained.
SELECT date, count(*) AS bronze_rows, count(DISTINCT order_id) AS orders,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_ingest
GROUP BY date
