-- trending_slots_closed_periods: DuckDB statement of the result, over views named after the tables.
WITH se AS (SELECT DISTINCT * FROM shop_events),
inp AS (SELECT src_partition, src_offset, ts, user_id FROM se WHERE user_id IS NOT NULL),
timed AS (SELECT *, max(ts) OVER (PARTITION BY src_partition ORDER BY src_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM inp),
kept AS (SELECT * FROM timed WHERE epoch_us(ts) // 3600000000 * 3600000000 + 3600000000 > epoch_us(stream_time) - 82800000000),
u AS (
  SELECT src_partition, src_offset, ts, user_id, (epoch_us(ts) // 86400000000 * 86400000000) AS p, (epoch_us(ts) // 3600000000 * 3600000000) AS s
  FROM kept),
nth AS (SELECT *, row_number() OVER (PARTITION BY p, user_id ORDER BY ts, src_partition, src_offset) AS k FROM u),
placed AS (SELECT *, row_number() OVER (PARTITION BY p, k ORDER BY ts, src_partition, src_offset) AS r FROM nth),
members AS (SELECT p, user_id, min(ts) AS admitted_at FROM placed WHERE r <= 10 GROUP BY p, user_id),
slots AS (SELECT s, user_id, count(*) AS n FROM u GROUP BY s, user_id),
joined AS (
  SELECT m.user_id, m.p, sl.s, sl.n FROM members m JOIN slots sl
    ON sl.user_id = m.user_id AND sl.s >= m.p AND sl.s + 3600000000 <= m.p + 86400000000
   AND sl.s + 3600000000 > epoch_us(m.admitted_at))
SELECT s // 1000 AS slot_start_ms, max(n) AS max_user_events FROM joined
WHERE s // 86400000000 * 86400000000 + 86400000000 <= (SELECT epoch_us(max(ts)) FROM se) - 82800000000
GROUP BY s
