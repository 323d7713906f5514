-- Bronze rows before and after deduplication, all null ids counting as one order.
SELECT count(*) AS bronze_rows,
       count(*) FILTER (recency = 1) AS deduped_rows,
       count(*) FILTER (recency > 1) AS duplicates_removed,
       count(*) FILTER (order_id IS NULL) AS null_key_rows
FROM ranked_versions
