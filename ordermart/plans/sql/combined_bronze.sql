-- Existing Bronze together with what ingesting the topic adds.
SELECT * FROM bronze_orders
UNION ALL BY NAME
SELECT * EXCLUDE (date) FROM bronze_ingest
