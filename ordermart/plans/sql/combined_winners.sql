-- The latest raw version of each order once the topic is ingested.
-- given: bronze_rows = combined_bronze
SELECT * FROM ranked_versions WHERE recency = 1
