-- join_latest_tables: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
u AS (
  SELECT src_partition, src_offset, ts, user_id, (epoch_us(ts) // 86400000000 * 86400000000) AS p, (epoch_us(ts) // 3600000000 * 3600000000) AS s
  FROM se WHERE user_id IS NOT NULL),
nth AS (SELECT *, row_number() OVER (PARTITION BY p, user_id ORDER BY ts, src_partition, src_offset) AS k FROM u),
placed AS (SELECT *, row_number() OVER (PARTITION BY p, k ORDER BY ts, src_partition, src_offset) AS r FROM nth),
members AS (SELECT p, user_id, min(ts) AS admitted_at FROM placed WHERE r <= 10 GROUP BY p, user_id),
slots AS (SELECT s, user_id, count(*) AS n FROM u GROUP BY s, user_id),
joined AS (
  SELECT m.user_id, m.p, sl.s, sl.n FROM members m JOIN slots sl
    ON sl.user_id = m.user_id AND sl.s >= m.p AND sl.s + 3600000000 <= m.p + 86400000000
   AND sl.s + 3600000000 > epoch_us(m.admitted_at)),
last_slot AS (
  SELECT user_id, (epoch_us(ts) // 3600000000 * 3600000000) AS s FROM se WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_partition DESC, src_offset DESC) = 1),
latest AS (
  SELECT l.user_id, l.s, count(*) AS n FROM last_slot l JOIN se ON se.user_id = l.user_id AND (epoch_us(se.ts) // 3600000000 * 3600000000) = l.s
  GROUP BY l.user_id, l.s),
lastday AS (SELECT user_id, max(p) AS p FROM members GROUP BY user_id)
SELECT d.user_id, make_timestamp(d.p) AS period_start, l.s // 1000 AS slot_start_ms, l.n AS slot_events
FROM lastday d JOIN latest l ON l.user_id = d.user_id
WHERE l.s >= d.p AND l.s + 3600000000 <= d.p + 86400000000
