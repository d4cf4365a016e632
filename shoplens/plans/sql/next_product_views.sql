-- next_product_views: DuckDB statement of the result, over views named after the tables.
WITH views AS (
  SELECT DISTINCT src_partition, src_offset, ts, user_id, product_id FROM shop_events
  WHERE event_name = 'productView' AND user_id IS NOT NULL AND product_id IS NOT NULL
), steps AS (
  SELECT *, lead(product_id) OVER w AS next_product_id, lead(ts) OVER w AS next_ts
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY ts, src_partition, src_offset)
), pairs AS (
  SELECT product_id, next_product_id, count(DISTINCT user_id) AS users FROM steps
  WHERE next_product_id <> product_id AND epoch_us(next_ts) - epoch_us(ts) <= 1800000000
  GROUP BY product_id, next_product_id
)
SELECT product_id, next_product_id, users,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY users DESC, next_product_id) AS INT) AS rank
FROM pairs QUALIFY rank <= 10
