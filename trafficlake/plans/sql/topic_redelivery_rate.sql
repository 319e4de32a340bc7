-- Redelivered copies per topic partition and UTC day.
WITH k AS (SELECT topic_partition, msg_offset, CAST(timezone('UTC', broker_ts) AS DATE) AS day, msg_value FROM traffic_messages),
  f AS (SELECT topic_partition, msg_value, min(msg_offset) AS first_offset FROM k GROUP BY 1, 2)
SELECT k.topic_partition, k.day, count(*) AS n_messages,
  count(*) FILTER (WHERE k.msg_offset > f.first_offset) AS n_redelivered,
  count(*) FILTER (WHERE k.msg_offset > f.first_offset) / count(*) AS redelivered_share
FROM k JOIN f ON k.topic_partition = f.topic_partition AND k.msg_value = f.msg_value
GROUP BY 1, 2
