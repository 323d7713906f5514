-- Bronze with both times as instants; unreadable ones are null.
SELECT b.*, sent.instant AS event_time, arrived.instant AS ingest_time
FROM bronze_rows b
LEFT JOIN instants sent ON sent.text = b.event_ts
LEFT JOIN instants arrived ON arrived.text = b.ingested_at
