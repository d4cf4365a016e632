"""shoplens: shop-event analytics on Spark.

The package turns a topic of JSON shop events (or its landed, typed history)
into the shop's live metrics -- product views and exact active users per
tumbling window, all-time gross merchandise value, and the trending time
slots of each day's most active users -- together with the building blocks
those metrics are made of: strict payload decoding and quarantine, late-data
rules, changelogs, latest-value tables and keyed sinks.

Layout:

* ``sources``   -- fixed-schema readers for the topic, the typed history and
  the consumer offset log, in batch and streaming form.
* ``functions`` -- column expressions: window bounds and labels, the JSON
  codec, record structs and sink encodings.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (filters,
  aggregations, ranking, joins, ordered running values, lateness).
* ``plans``     -- whole jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming jobs with checkpointed, replay-safe
  outputs.
"""

__version__ = "0.1.0"
