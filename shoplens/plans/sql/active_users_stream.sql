-- active_users_stream: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
inp AS (SELECT src_partition, src_offset, ts, user_id FROM se WHERE user_id IS NOT NULL),
timed AS (SELECT *, max(ts) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM inp),
kept AS (SELECT * FROM timed WHERE epoch_us(ts) // 10000000 * 10000000 + 10000000 > epoch_us(stream_time) - 86390000000)
SELECT make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end, count(DISTINCT user_id) AS users
FROM kept GROUP BY 1, 2
