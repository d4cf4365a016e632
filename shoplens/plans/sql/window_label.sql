-- window_label: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset,
       strftime(make_timestamp((epoch_us(ts) // 5000000 * 5000000)), '%Y-%m-%dT%H:%M:%SZ') || ' - ' ||
       strftime(make_timestamp((epoch_us(ts) // 5000000 * 5000000) + 5000000), '%Y-%m-%dT%H:%M:%SZ') AS label
FROM se
