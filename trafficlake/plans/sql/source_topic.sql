-- Every topic message once, with position, broker time and unchanged bytes.
SELECT topic_partition, msg_offset, broker_ts, msg_value AS value FROM traffic_messages
