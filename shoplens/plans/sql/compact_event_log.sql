-- compact_event_log: DuckDB statement of the result, over views named after the tables.
WITH r AS (SELECT DISTINCT * FROM event_log WHERE key IS NOT NULL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1)
SELECT topic, partition, key, "offset", "timestamp", value FROM l WHERE value IS NOT NULL
