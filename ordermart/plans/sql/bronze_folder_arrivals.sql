-- The rows that each date folder received on each day.
SELECT date, ingest_date, (ingest_date - date)::INT AS days_late, count(*) AS bronze_rows,
       sum(count(*)) OVER (PARTITION BY date ORDER BY ingest_date NULLS LAST)
           / sum(count(*)) OVER (PARTITION BY date) AS complete_share
FROM (SELECT date, instant::DATE AS ingest_date FROM bronze_backfill LEFT JOIN instants ON text = ingested_at)
GROUP BY date, ingest_date
