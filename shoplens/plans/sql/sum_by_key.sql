-- sum_by_key: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT event_name, CAST(sum(amount) AS BIGINT) AS total, count(*) AS orders FROM se WHERE event_name IS NOT NULL AND amount IS NOT NULL GROUP BY 1
