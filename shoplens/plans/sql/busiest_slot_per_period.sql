-- busiest_slot_per_period: DuckDB statement of the result, over views named after the tables.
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
t AS (SELECT s, max(n) AS m FROM joined GROUP BY s)
SELECT make_timestamp(s // 86400000000 * 86400000000) AS period_start, s // 1000 AS slot_start_ms, m AS max_user_events FROM t
QUALIFY row_number() OVER (PARTITION BY s // 86400000000 ORDER BY m DESC, s) = 1
