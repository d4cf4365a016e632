-- first_seen_in_window: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT make_timestamp((epoch_us(ts) // 10000000 * 10000000)) AS window_start, user_id, src_partition, src_offset, ts
FROM se WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY (epoch_us(ts) // 10000000 * 10000000), user_id ORDER BY ts, src_partition, src_offset) = 1
