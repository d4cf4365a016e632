-- window_bounds_millis: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset,
       (epoch_us(ts) // 3600000000 * 3600000000) // 1000 AS slot_start_ms, (epoch_us(ts) // 3600000000 * 3600000000) // 1000 + 3600000 AS slot_end_ms,
       (epoch_us(ts) // 86400000000 * 86400000000) // 1000 AS period_start_ms, (epoch_us(ts) // 86400000000 * 86400000000) // 1000 + 86400000 AS period_end_ms
FROM se
