-- The dimensions once the whole topic is ingested.
-- given: bronze_rows = combined_bronze
SELECT * FROM dimension_rows
