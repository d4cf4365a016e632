-- product_views_changelog: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, make_timestamp((epoch_us(ts) // 5000000 * 5000000)) AS window_start,
       row_number() OVER (PARTITION BY (epoch_us(ts) // 5000000 * 5000000) ORDER BY ts, src_partition, src_offset) AS views_so_far
FROM se WHERE event_name = 'productView'
