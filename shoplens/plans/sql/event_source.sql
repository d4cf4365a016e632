-- event_source: DuckDB statement of the result, over views named after the tables.
SELECT DISTINCT topic, partition, "offset", "timestamp", key, value FROM event_log
