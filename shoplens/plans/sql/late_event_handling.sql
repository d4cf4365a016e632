-- late_event_handling: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
t AS (SELECT src_partition, src_offset, ts,
             max(ts) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
      FROM se)
SELECT src_partition, src_offset, ts, stream_time,
       (epoch_us(ts) // 3600000000 * 3600000000) + 3600000000 > epoch_us(stream_time) - 82800000000 AS kept
FROM t
