-- product_views_stream: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
inp AS (SELECT src_partition, src_offset, ts FROM se WHERE event_name = 'productView'),
timed AS (SELECT *, max(ts) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM inp),
kept AS (SELECT * FROM timed WHERE epoch_us(ts) // 5000000 * 5000000 + 5000000 > epoch_us(stream_time) - 86395000000)
SELECT make_timestamp(epoch_us(ts) // 5000000 * 5000000) AS window_start,
       make_timestamp(epoch_us(ts) // 5000000 * 5000000 + 5000000) AS window_end, count(*) AS views
FROM kept GROUP BY 1, 2
