-- resume_start_offsets: DuckDB statement of the result, over views named after the tables.
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
latest AS (SELECT group_id, topic, partition, committed_offset FROM c
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts DESC, committed_offset DESC) = 1),
bounds AS (SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS log_end_offset FROM event_log GROUP BY 1, 2)
SELECT b.topic, b.partition, coalesce(l.committed_offset, b.first_offset) AS start_offset, l.committed_offset IS NOT NULL AS from_commit
FROM bounds b LEFT JOIN latest l ON l.group_id = 'shop-metrics' AND l.topic = b.topic AND l.partition = b.partition
