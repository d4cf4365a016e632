-- running_gmv: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events)
SELECT src_partition, src_offset, ts,
       CAST(sum(amount) OVER (ORDER BY ts, src_partition, src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_gmv
FROM se WHERE event_name = 'order' AND order_status = 'success' AND amount IS NOT NULL
