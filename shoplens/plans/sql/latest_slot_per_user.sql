-- latest_slot_per_user: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
last_slot AS (
  SELECT user_id, (epoch_us(ts) // 3600000000 * 3600000000) AS s FROM se WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_partition DESC, src_offset DESC) = 1),
latest AS (
  SELECT l.user_id, l.s, count(*) AS n FROM last_slot l JOIN se ON se.user_id = l.user_id AND (epoch_us(se.ts) // 3600000000 * 3600000000) = l.s
  GROUP BY l.user_id, l.s)
SELECT user_id, s // 1000 AS slot_start_ms, n AS slot_events FROM latest
