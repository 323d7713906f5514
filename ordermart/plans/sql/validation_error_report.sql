-- Messages, senders and times of each violation.
SELECT error, count(*) AS messages, count(*) FILTER (len(errors) = 1) AS only_error, count(DISTINCT msg_key) AS senders,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen, min(message_id) AS example_message_id
FROM validation_errors JOIN validate_events USING (message_id) JOIN topic_messages USING (message_id)
GROUP BY error
