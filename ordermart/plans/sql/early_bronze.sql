-- Existing Bronze together with the first week of the topic.
SELECT * FROM bronze_orders
UNION ALL BY NAME
SELECT * EXCLUDE (date) FROM bronze_ingest WHERE ingested_at < '2026-04-06'
