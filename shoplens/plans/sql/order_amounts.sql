-- order_amounts: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, event_name AS key, amount AS value FROM se WHERE event_name = 'order' AND order_status = 'success'
