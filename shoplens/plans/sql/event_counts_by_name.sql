-- event_counts_by_name: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT event_name, count(*) AS records, count(DISTINCT user_id) AS users FROM se GROUP BY 1
