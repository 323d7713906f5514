-- Messages, bytes and keys of each shard.
SELECT shard, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
       first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key, max(key_messages) AS top_key_messages,
       count(*) FILTER (msg_key <> seller_id) AS mismatched_keys
FROM (SELECT *, count(msg_key) OVER (PARTITION BY shard, msg_key) AS key_messages FROM topic_messages)
LEFT JOIN decoded_messages USING (message_id)
GROUP BY shard
