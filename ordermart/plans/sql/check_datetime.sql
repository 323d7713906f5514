-- The messages whose event time is text but no full date-time.
SELECT message_id, text AS event_ts, is_valid AS otherwise_valid
FROM message_fields JOIN validate_events USING (message_id)
WHERE field_name = 'event_ts' AND json_type = 'string'
  AND (try_cast(left(text, 10) AS DATE) IS NULL
       OR NOT regexp_full_match(text,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'))
