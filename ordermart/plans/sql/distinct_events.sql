-- Each event once, with its deliveries.
SELECT * EXCLUDE (ingested_at), count(*) AS deliveries,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_orders
GROUP BY ALL
