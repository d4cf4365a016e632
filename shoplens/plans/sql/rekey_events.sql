-- rekey_events: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, event_name AS name_key, user_id AS user_key FROM se
