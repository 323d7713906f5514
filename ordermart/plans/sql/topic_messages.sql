-- The topic, with arrival times in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts) FROM order_messages
