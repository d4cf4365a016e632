-- daily_active_users: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT make_timestamp((epoch_us(ts) // 86400000000 * 86400000000)) AS period_start, count(DISTINCT user_id) AS users FROM se WHERE user_id IS NOT NULL GROUP BY 1
