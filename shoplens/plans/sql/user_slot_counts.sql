-- user_slot_counts: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT make_timestamp((epoch_us(ts) // 3600000000 * 3600000000)) AS slot_start, user_id, count(*) AS events FROM se WHERE user_id IS NOT NULL GROUP BY 1, 2
