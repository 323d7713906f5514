-- The topic's events per hour of event time and status.
-- given: bronze_rows = bronze_ingest
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(status, 'UNKNOWN') AS status, count(*) AS events,
       count(*) FILTER (ingest_time > event_time + INTERVAL 1 HOUR) AS late_events,
       round(sum(coalesce(total_amount, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS amount
FROM timed_bronze
GROUP BY 1, 2
