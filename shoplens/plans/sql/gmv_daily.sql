-- gmv_daily: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
d AS (SELECT (epoch_us(ts) // 86400000000 * 86400000000) AS p, CAST(sum(amount) AS BIGINT) AS gmv FROM se
      WHERE event_name = 'order' AND order_status = 'success' AND amount IS NOT NULL GROUP BY 1)
SELECT make_timestamp(p) AS period_start, gmv, CAST(sum(gmv) OVER (ORDER BY p) AS BIGINT) AS gmv_to_date FROM d
