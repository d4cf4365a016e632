"""Jobs over the raw topic (``event_log``) and its readers' offsets.

Each function takes the Spark session and the folder holding the tables and
returns the job's result as a DataFrame.  Batch forms of the metric jobs give
the final result the live jobs in :mod:`shoplens.streaming` converge to: the
same strict decoding, the same per-partition lateness rule and the same keyed
records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import aggregates as agg
from shoplens.operators import topic as tp
from shoplens.operators.behaviour import user_visits as visits_of, weekly_retention as retention_of
from shoplens.operators.changelog import accepted_by_window, default_grace, drop_late, with_stream_times
from shoplens.operators.events import PRODUCT_VIEW, distinct_records
from shoplens.operators.trending import trending_time_slots
from shoplens.plans import sinks
from shoplens.session import checkpoint_root, new_run_dir, use_utc
from shoplens.sources.tables import EVENT_COLUMNS, read_consumer_offsets, read_event_log, read_shop_events

PRODUCT_VIEWS_WINDOW = "5 seconds"
ACTIVE_USERS_WINDOW = "10 seconds"
TRENDING_SLOT = "1 hour"
TRENDING_PERIOD = "1 day"
TRENDING_GRACE = "23 hours"
TOP_N = 10
# Stream times of product views and of records with a user.  Events that bring them along are a table without copies.
VIEWS_TIME, USERS_TIME = "views_time", "users_time"


def event_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic from the earliest offset, each record once."""
    return tp.event_source(read_event_log(spark, tables_dir))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every valid record of the topic."""
    return tp.decode_events(read_event_log(spark, tables_dir))


def _quarantine(spark: SparkSession) -> str:
    return f"{new_run_dir(spark, 'quarantine')}/records"


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record labelled valid or invalid with a reason; invalid ones also go to a quarantine table."""
    return tp.validate_events(read_event_log(spark, tables_dir), _quarantine(spark))


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: every invalid record with its raw bytes and a reason."""
    path = _quarantine(spark)
    labelled = tp.checked(read_event_log(spark, tables_dir), path)
    return spark.read.schema(tp.quarantined(labelled).schema).parquet(path)


def compact_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted topic: latest value per partition and key, tombstones removed."""
    return tp.compact_event_log(read_event_log(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows, records, copies, producer retries, tombstones and null keys per partition."""
    return tp.redelivery_report(read_event_log(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed offset, log end offset and lag per reader group and partition."""
    return tp.consumer_lag(read_consumer_offsets(spark, tables_dir), read_event_log(spark, tables_dir))


def resume_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the metrics application resumes in each partition."""
    return tp.resume_start_offsets(read_consumer_offsets(spark, tables_dir), read_event_log(spark, tables_dir))


def resume_backlog_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events the metrics application has not processed yet."""
    return tp.resume_backlog_events(read_consumer_offsets(spark, tables_dir), read_event_log(spark, tables_dir))


def gmv_history_and_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time merchandise value over the landed history plus the raw topic.

    Copies are dropped last, from the few narrow rows of orders, so no task holds payloads.
    """
    history = distinct_records(
        agg.qualifying_orders(read_shop_events(spark, tables_dir)).select(
            "src_partition", "src_offset", "event_name", "amount"
        )
    )
    decoded = tp.typed_events(tp.label_payloads(read_event_log(spark, tables_dir)))
    live = distinct_records(agg.qualifying_orders(decoded).select("src_partition", "src_offset", "event_name", "amount"))
    both = history.unionByName(live)
    return both.groupBy("event_name").agg(F.sum(F.col("amount").cast("bigint")).alias("gmv"))


def user_visits(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """The table of user visits over the landed history plus the raw topic, written to a folder of its own.

    Invalid payloads go to a quarantine table, or stop the job without ``quarantine``.
    """
    columns = ["src_partition", "src_offset", "ts", "user_id", "event_name", "order_status", "amount"]
    history = read_shop_events(spark, tables_dir).select(F.lit("shop_events").alias("origin"), *columns)
    live = _checked_events(spark, tables_dir, quarantine).select(F.lit("event_log"), *columns)
    return _written(visits_of(history.union(live), copies=True), "user-visits")


def erase_users_job(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """The events of history and topic without those that users' tombstones delete, written as a new table."""
    live = _checked_events(spark, tables_dir, quarantine).distinct()
    history = distinct_records(read_shop_events(spark, tables_dir)).select(*live.columns)
    both = history.select(F.lit("shop_events").alias("origin"), "*").union(live.select(F.lit("event_log"), "*"))
    return _written(tp.without_erased_users(both, read_event_log(spark, tables_dir)), "events-after-erasure")


def _checked_events(spark: SparkSession, tables_dir: str, quarantine: bool) -> DataFrame:
    """The topic's typed events, copies included; an invalid payload goes to a quarantine table or stops the job.

    To quarantine, the topic is decoded once into a table that both kinds of records are read from.
    """
    topic = read_event_log(spark, tables_dir)
    if not quarantine:
        return tp.typed_events(tp.checked(topic))
    decoded = _written(tp.decoded_records(tp.label_payloads(topic.select(*tp.ENVELOPE_COLUMNS))), "decoded-topic")
    decoded.where("not valid").select("invalid.*").distinct().write.parquet(_quarantine(spark))
    return decoded.where("valid").select(*EVENT_COLUMNS)


def _written(rows: DataFrame, job: str) -> DataFrame:
    """The rows as a table in a folder of their own."""
    path = f"{new_run_dir(rows.sparkSession, job)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new users come back in later weeks, over history and raw topic."""
    live = tp.typed_events(tp.label_payloads(read_event_log(spark, tables_dir)))  # copies change nothing here
    return retention_of(read_shop_events(spark, tables_dir).select("user_id", "ts").union(live.select("user_id", "ts")))


def gmv_counted_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchandise value that the metrics application counted again after rewinds."""
    return tp.value_counted_twice(read_consumer_offsets(spark, tables_dir), read_event_log(spark, tables_dir))


# --- metric jobs over the raw topic: final results ------------------------------------------------


def _in_time(records: DataFrame, time: str, size: str, grace: int | str) -> DataFrame:
    """The records that aren't late, by the stream time that they bring along in ``time`` if they do."""
    if time in records.columns:
        return records.where(accepted_by_window("ts", time, size, grace))
    return drop_late(records, size, grace)


def _narrow(events: DataFrame, *columns: str) -> DataFrame:
    """The columns that ``events`` have of these, after each record's place and time."""
    return events.select("src_partition", "src_offset", "ts", *[c for c in columns if c in events.columns])


def product_view_counts(events: DataFrame, size: str = PRODUCT_VIEWS_WINDOW, late: bool = False) -> DataFrame:
    """Product views per window of typed topic events, without late ones unless ``late``."""
    views = events.where(F.col("event_name") == PRODUCT_VIEW).transform(_narrow, VIEWS_TIME)
    kept = views if late else _in_time(views, VIEWS_TIME, size, default_grace(size))
    return agg.windowed_count_by_key(kept, size, name="views")


def active_user_counts(events: DataFrame, size: str = ACTIVE_USERS_WINDOW, late: bool = False) -> DataFrame:
    """Distinct users per window of typed topic events, without late ones unless ``late``."""
    users = events.where(F.col("user_id").isNotNull()).transform(_narrow, "user_id", USERS_TIME)
    kept = users if late else _in_time(users, USERS_TIME, size, default_grace(size))
    return agg.distinct_users_per_window(kept, size)


def trending_slots_on_topic(events: DataFrame, late: bool = False) -> DataFrame:
    """Trending slots of typed topic events, without late ones (by their hour) unless ``late``."""
    users = events.where(F.col("user_id").isNotNull()).transform(_narrow, "user_id", USERS_TIME)
    kept = users if late else _in_time(users, USERS_TIME, TRENDING_SLOT, TRENDING_GRACE)
    return trending_time_slots(kept, TOP_N, TRENDING_SLOT, TRENDING_PERIOD, "ever", copies=USERS_TIME not in events.columns)


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic events, written once to the shared checkpoint folder.

    The metric plans read their input in several branches (the staged running
    maximum reads it twice); reading a landed copy decodes every payload once
    and cuts the lineage, so a lost executor re-reads the landed files instead
    of re-decoding the topic.
    """
    checkpoint_root(spark)
    return decode_events(spark, tables_dir).checkpoint(eager=True)


def product_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed records of the product-view job: window label and 8-byte count."""
    use_utc(spark)
    return sinks.product_view_records(product_view_counts(landed_events(spark, tables_dir)))


def active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed records of the distinct-user job: epoch-ms key, decimal count."""
    return sinks.window_count_records(active_user_counts(landed_events(spark, tables_dir)), "users")


def gmv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final record of the merchandise-value job: key 'order', decimal total."""
    return sinks.gmv_records(agg.gmv_total(decode_events(spark, tables_dir)))


def trending_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed records of the trending-slot job."""
    return sinks.trending_slot_records(trending_slots_on_topic(landed_events(spark, tables_dir)))


def metric_records(events: DataFrame, late: bool = False) -> DataFrame:
    """The four jobs' final records, tagged by destination."""
    parts = {
        sinks.PRODUCT_VIEWS_TOPIC: sinks.product_view_records(product_view_counts(events, late=late)),
        sinks.ACTIVE_USERS_TOPIC: sinks.window_count_records(active_user_counts(events, late=late), "users"),
        sinks.GMV_TOPIC: sinks.gmv_records(agg.gmv_total(events)),
        sinks.TRENDING_SLOTS_TOPIC: sinks.trending_slot_records(trending_slots_on_topic(events, late)),
    }
    return reduce(DataFrame.unionByName, [sinks.as_bytes_value(rows, topic) for topic, rows in parts.items()])


def all_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four jobs' final records off one decode of the topic, tagged by destination."""
    use_utc(spark)
    return metric_records(landed_events(spark, tables_dir))


def metric_corrections_job(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    """The metric records that dropping late events left wrong, with their right values, written for publishing.

    The events are written once with the stream times that decide which are late.  A null ``right_value`` deletes the record.  Each destination's corrections
    are a folder of keyed records beside the table that is returned.
    """
    use_utc(spark)
    checked = _checked_events(spark, tables_dir, quarantine)
    columns = ["src_partition", "src_offset", "ts", "event_name", "user_id", "order_status", "amount"]
    times = {
        VIEWS_TIME: F.when(F.col("event_name") == PRODUCT_VIEW, F.col("ts")),
        USERS_TIME: F.when(F.col("user_id").isNotNull(), F.col("ts")),
    }
    events = _written(with_stream_times(checked.select(*columns), times), "timed-events")
    live = metric_records(events).withColumnRenamed("value", "live_value")
    right = metric_records(events, late=True).withColumnRenamed("value", "right_value")
    wrong = _written(live.join(right, ["topic", "key"], "full").where("not live_value <=> right_value"), "metric-corrections")
    folder = new_run_dir(spark, "corrected-records")
    for topic in (sinks.PRODUCT_VIEWS_TOPIC, sinks.ACTIVE_USERS_TOPIC, sinks.GMV_TOPIC, sinks.TRENDING_SLOTS_TOPIC):
        records = wrong.where(F.col("topic") == topic).select("key", F.col("right_value").alias("value"))
        sinks.write_keyed_records(records, f"{folder}/{topic}")
    return wrong
