-- Each top-level key and JSON type in use.
SELECT field_name, json_type, count(*) AS messages,
       count(*) / (SELECT count(event) FROM parsed_messages) AS share,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       declared_type IS NOT NULL AS is_declared, declared_type IS NOT DISTINCT FROM json_type AS is_expected
FROM message_fields
GROUP BY field_name, json_type, declared_type
