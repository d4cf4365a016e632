-- product_views_per_window: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events), v AS (SELECT (epoch_us(ts) // 5000000 * 5000000) AS ws, count(*) AS views FROM se WHERE event_name = 'productView' GROUP BY 1)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, views FROM v
