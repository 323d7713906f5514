-- The rows of Gold once the topic is ingested.
-- given: bronze_rows = combined_bronze
SELECT * FROM gold_rows
