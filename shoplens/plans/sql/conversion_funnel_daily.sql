-- conversion_funnel_daily: DuckDB statement of the result, over views named after the tables.
WITH steps AS (
  SELECT DISTINCT epoch_us(ts) // 86400000000 * 86400000000 AS p, user_id,
         CASE WHEN event_name = 'productView' THEN 'viewed'
              WHEN event_name = 'addToCart' THEN 'carted'
              WHEN event_name = 'order' AND order_status = 'success' THEN 'ordered' END AS step
  FROM shop_events WHERE user_id IS NOT NULL),
daily AS (
  SELECT p, count(*) FILTER (WHERE step = 'viewed') AS viewed, count(*) FILTER (WHERE step = 'carted') AS carted,
         count(*) FILTER (WHERE step = 'ordered') AS ordered
  FROM steps WHERE step IS NOT NULL GROUP BY p)
SELECT make_timestamp(p) AS period_start, viewed, carted, ordered,
       CASE WHEN viewed > 0 THEN carted / viewed END AS cart_rate,
       CASE WHEN carted > 0 THEN ordered / carted END AS order_rate
FROM daily
