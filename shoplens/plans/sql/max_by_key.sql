-- max_by_key: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT location, greatest(max(amount), 0)::BIGINT AS max_amount FROM se WHERE location IS NOT NULL AND amount IS NOT NULL GROUP BY 1
