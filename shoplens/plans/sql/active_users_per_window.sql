-- active_users_per_window: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events), a AS (SELECT (epoch_us(ts) // 10000000 * 10000000) AS ws, count(DISTINCT user_id) AS users FROM se WHERE user_id IS NOT NULL GROUP BY 1)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, users FROM a
