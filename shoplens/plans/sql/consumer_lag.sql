-- consumer_lag: DuckDB statement of the result, over views named after the tables.
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
latest AS (SELECT group_id, topic, partition, committed_offset FROM c
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts DESC, committed_offset DESC) = 1),
bounds AS (SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS log_end_offset FROM event_log GROUP BY 1, 2)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, b.log_end_offset, b.log_end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN bounds b ON b.topic = l.topic AND b.partition = l.partition
