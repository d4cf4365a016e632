-- late_records_daily: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
t AS (SELECT src_partition, src_offset, ts,
             max(ts) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
      FROM se),
k AS (SELECT *, epoch_us(ts) // 3600000000 * 3600000000 + 3600000000 > epoch_us(stream_time) - 82800000000 AS kept FROM t)
SELECT src_partition, make_timestamp(epoch_us(ts) // 86400000000 * 86400000000) AS period_start, count(*) AS records,
       count(*) FILTER (WHERE NOT kept) AS late_records,
       max((epoch_us(stream_time) - epoch_us(ts)) // 1000000) FILTER (WHERE NOT kept) AS max_late_seconds
FROM k GROUP BY 1, 2
