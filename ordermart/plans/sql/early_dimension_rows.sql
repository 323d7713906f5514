-- The dimensions once the first week of the topic is ingested.
-- given: bronze_rows = early_bronze
SELECT * FROM dimension_rows
