-- redelivery_report: DuckDB statement of the result, over views named after the tables.
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp", key, value FROM event_log),
d AS (SELECT topic, partition, count(*) AS delivered FROM event_log GROUP BY 1, 2),
p AS (SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
             count(*) FILTER (WHERE key IS NULL) AS null_keys FROM r GROUP BY 1, 2),
s AS (SELECT topic, partition, CAST(sum(n - 1) AS BIGINT) AS producer_retries
      FROM (SELECT topic, partition, key, value, "timestamp", count(*) AS n FROM r GROUP BY ALL) GROUP BY 1, 2)
SELECT d.topic, d.partition, d.delivered, p.records, d.delivered - p.records AS copies, s.producer_retries, p.tombstones, p.null_keys
FROM d JOIN p USING (topic, partition) JOIN s USING (topic, partition)
