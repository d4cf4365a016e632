-- gmv_by_location: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT location, CAST(sum(amount) AS BIGINT) AS gmv, count(*) AS orders FROM se WHERE event_name = 'order' AND order_status = 'success' AND amount IS NOT NULL GROUP BY 1
