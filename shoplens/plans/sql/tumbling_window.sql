-- tumbling_window: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, make_timestamp((epoch_us(ts) // 5000000 * 5000000)) AS window_start, make_timestamp((epoch_us(ts) // 5000000 * 5000000) + 5000000) AS window_end FROM se
