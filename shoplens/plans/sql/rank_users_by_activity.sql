-- rank_users_by_activity: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
counts AS (
  SELECT (epoch_us(ts) // 86400000000 * 86400000000) AS p, user_id, count(*) AS events, max(ts) AS last_ts
  FROM se WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY events DESC, last_ts, user_id) AS rank FROM counts)
SELECT make_timestamp(p) AS period_start, user_id, events, last_ts, rank::INTEGER AS rank FROM ranked
