-- drop_null_records: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, ts, event_name, user_id, product_id, location, order_status, amount FROM se WHERE user_id IS NOT NULL
