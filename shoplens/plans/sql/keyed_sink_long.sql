-- keyed_sink_long: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events), v AS (SELECT (epoch_us(ts) // 5000000 * 5000000) AS ws, count(*) AS views FROM se WHERE event_name = 'productView' GROUP BY 1)
SELECT strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%SZ') || ' - ' || strftime(make_timestamp(ws + 5000000), '%Y-%m-%dT%H:%M:%SZ') AS key,
       unhex(lpad(hex(views), 16, '0')) AS value
FROM v
