-- The Bronze rows that the topic gives.
SELECT * EXCLUDE (message_id) FROM decoded_messages
