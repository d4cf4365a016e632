-- current_max_by_key: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
cur AS (
  SELECT user_id, location, amount FROM se WHERE user_id IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_partition DESC, src_offset DESC) = 1)
SELECT location, max(amount)::BIGINT AS max_current_amount, count(*) AS users FROM cur WHERE location IS NOT NULL GROUP BY 1
