-- product_views_by_product: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT make_timestamp((epoch_us(ts) // 3600000000 * 3600000000)) AS window_start, product_id, count(*) AS views FROM se WHERE event_name = 'productView' AND product_id IS NOT NULL GROUP BY 1, 2
