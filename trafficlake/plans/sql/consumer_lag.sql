-- Retained range, committed position, lag and expired messages per consumer group and partition.
WITH r AS (SELECT topic_partition, min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end
           FROM traffic_messages GROUP BY topic_partition),
  g AS (SELECT DISTINCT consumer_group FROM consumer_offsets),
  c AS (SELECT consumer_group, topic_partition, max(committed_offset) AS committed_offset
        FROM consumer_offsets GROUP BY 1, 2)
SELECT g.consumer_group, r.topic_partition, r.log_start, r.log_end, c.committed_offset,
  CAST(greatest(r.log_end - CASE WHEN c.committed_offset IS NULL OR c.committed_offset < r.log_start
                                 THEN r.log_start ELSE c.committed_offset END, 0) AS BIGINT) AS lag,
  CAST(CASE WHEN c.committed_offset < r.log_start THEN r.log_start - c.committed_offset ELSE 0 END AS BIGINT) AS expired
FROM g CROSS JOIN r
LEFT JOIN c ON c.consumer_group = g.consumer_group AND c.topic_partition = r.topic_partition
