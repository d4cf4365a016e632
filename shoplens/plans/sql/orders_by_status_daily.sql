-- orders_by_status_daily: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT make_timestamp(epoch_us(ts) // 86400000000 * 86400000000) AS period_start, order_status,
       count(*) AS orders, CAST(sum(amount) AS BIGINT) AS amount, count(amount) AS with_amount
FROM se WHERE event_name = 'order' GROUP BY 1, 2
