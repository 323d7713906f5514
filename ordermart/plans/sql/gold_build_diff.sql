-- The rows of each Gold table before and after the topic is ingested, compared by key.
SELECT table_name,
       count(key) FILTER (earlier IS NULL) AS added, count(key) FILTER (later IS NULL) AS removed,
       count(key) FILTER (earlier <> later) AS changed, count(key) FILTER (earlier = later) AS unchanged
FROM gold_totals
LEFT JOIN (
    SELECT table_name, key, a.contents AS earlier, b.contents AS later
    FROM gold_rows a FULL JOIN combined_gold_rows b USING (table_name, key)
) USING (table_name)
GROUP BY table_name
