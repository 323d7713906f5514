-- How late events arrived, per day of arrival.
SELECT ingest_date, count(*) AS bronze_rows, count(*) - count(lag) AS untimed_rows,
       count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 86400) AS late_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS p50_lag,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM (SELECT ingest_time::DATE AS ingest_date, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag
      FROM timed_bronze)
GROUP BY ingest_date
