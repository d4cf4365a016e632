-- count_by_derived_key: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT (epoch_us(ts) // 86400000000 * 86400000000) // 1000 AS day_start_ms, count(*) AS records FROM se GROUP BY 1
