"""Jobs over the typed event history (``shop_events``).

Each function takes the Spark session and the folder holding the tables and
returns the job's result as a DataFrame; nothing is collected.  Redelivered
copies (rows sharing ``src_partition, src_offset``) count once, and record
order is ``(ts, src_partition, src_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.codec import encode_payload
from shoplens.functions.windows import window_label, window_start_millis
from shoplens.operators import aggregates as agg
from shoplens.operators import approx, behaviour, changelog, events as ev, list_changelog, ranking, trending
from shoplens.plans import sinks
from shoplens.session import new_run_dir, use_utc
from shoplens.sources.tables import read_shop_events

# --- record-level projections and filters -------------------------------------------------


def filter_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-view records, matched exactly by name, all columns unchanged."""
    return ev.distinct_records(ev.filter_product_views(read_shop_events(spark, tables_dir)))


def filter_successful_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with status exactly 'success', all columns unchanged."""
    return ev.distinct_records(ev.filter_successful_orders(read_shop_events(spark, tables_dir)))


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a user: the input of the per-user metrics."""
    return ev.distinct_records(ev.drop_null_records(read_shop_events(spark, tables_dir)))


def rekey_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record keyed by its event name and by its user."""
    return ev.rekey_events(ev.distinct_records(read_shop_events(spark, tables_dir).select(
        "src_partition", "src_offset", "event_name", "user_id")))


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful orders as (name, amount) pairs, the input of the GMV sum."""
    orders = ev.filter_successful_orders(read_shop_events(spark, tables_dir)).select(
        "src_partition", "src_offset", "event_name", "order_status", "amount"
    )
    return ev.order_amounts(ev.distinct_records(orders))


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the bounds of its 5-second window."""
    records = ev.distinct_records(read_shop_events(spark, tables_dir).select("src_partition", "src_offset", "ts"))
    return agg.tumbling_window(records, "5 seconds").select("src_partition", "src_offset", "window_start", "window_end")


def window_bounds_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its hourly slot and UTC day bounds in epoch milliseconds."""
    records = ev.distinct_records(read_shop_events(spark, tables_dir).select("src_partition", "src_offset", "ts"))
    bounded = agg.window_starts_millis(records, "ts", {"slot": "1 hour", "period": "1 day"})
    return bounded.select("src_partition", "src_offset", "slot_start_ms", "slot_end_ms", "period_start_ms", "period_end_ms")


def window_label_of_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the text label of its 5-second window."""
    use_utc(spark)
    records = ev.distinct_records(read_shop_events(spark, tables_dir).select("src_partition", "src_offset", "ts"))
    windows = agg.tumbling_window(records, "5 seconds")
    return windows.select("src_partition", "src_offset", window_label("window_start", "window_end").alias("label"))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record serialized to the compact producer JSON, null fields kept."""
    records = ev.distinct_records(read_shop_events(spark, tables_dir))
    return records.select("src_partition", "src_offset", encode_payload().alias("json"))


# --- aggregations --------------------------------------------------------------------------


def product_views_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views per 5-second window over all products."""
    return agg.product_views_per_window(read_shop_events(spark, tables_dir), "5 seconds")


def active_users_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per 10-second window."""
    return agg.distinct_users_per_window(read_shop_events(spark, tables_dir), "10 seconds")


def gmv_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time merchandise value of successful orders."""
    return agg.gmv_total(read_shop_events(spark, tables_dir))


def user_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events per hourly window."""
    return agg.user_slot_counts(read_shop_events(spark, tables_dir), "1 hour").select("slot_start", "user_id", "events")


def first_seen_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first record per 10-second window."""
    return agg.first_seen_in_window(read_shop_events(spark, tables_dir), "10 seconds")


def count_by_derived_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC day, the day derived from each record's time."""
    counts = agg.count_by_derived_key(read_shop_events(spark, tables_dir), window_start_millis("ts", "1 day"))
    return counts.select(F.col("_key").alias("day_start_ms"), "records")


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit amount totals per exact event name."""
    return agg.sum_by_key(read_shop_events(spark, tables_dir))


def period_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's final event count and last event time per user."""
    return agg.period_user_counts(read_shop_events(spark, tables_dir), "1 day")


def max_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest amount ever seen per location, never below zero."""
    return agg.max_by_key(read_shop_events(spark, tables_dir))


def current_max_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the largest of its users' current amounts."""
    return agg.current_max_by_key(read_shop_events(spark, tables_dir))


def user_window_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user hourly counts as (user, count, started, ended) records."""
    return agg.user_window_records(read_shop_events(spark, tables_dir), "1 hour")


def event_counts_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct users per exact event name."""
    return agg.event_counts_by_name(read_shop_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per UTC day."""
    return agg.daily_active_users(read_shop_events(spark, tables_dir))


def product_views_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views per product and hourly window."""
    return agg.product_views_by_product(read_shop_events(spark, tables_dir), "1 hour").select(
        "window_start", "product_id", "views"
    )


def next_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the ten products that most users view right after it."""
    columns = ["src_partition", "src_offset", "ts", "event_name", "user_id", "product_id"]
    views = ev.filter_product_views(read_shop_events(spark, tables_dir)).select(*columns)
    return behaviour.next_product_views(ev.distinct_records(views))


def gmv_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchandise value of successful orders per delivery location."""
    return agg.gmv_by_location(read_shop_events(spark, tables_dir))


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers, cart users and buyers per UTC day with conversion rates."""
    return agg.conversion_funnel_daily(read_shop_events(spark, tables_dir))


def orders_by_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records and amounts per UTC day and exact order status."""
    return agg.orders_by_status_daily(read_shop_events(spark, tables_dir))


def gmv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchandise value per UTC day with the running total at each day's end."""
    return changelog.gmv_daily(read_shop_events(spark, tables_dir))


def running_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running all-time merchandise value after each successful order."""
    return changelog.running_gmv(read_shop_events(spark, tables_dir))


def product_views_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 5-second window's running view count after every view."""
    return changelog.product_views_changelog(read_shop_events(spark, tables_dir), "5 seconds")


def late_event_handling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: stream time of its partition and whether its hour still accepts it."""
    return changelog.late_event_handling(read_shop_events(spark, tables_dir), "1 hour", "23 hours")


def late_records_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per source partition and day that an hourly window with 23 h grace would drop."""
    return changelog.late_records_daily(read_shop_events(spark, tables_dir), "1 hour", "23 hours")


# --- ranking and trending slots ---------------------------------------------------------------


def rank_users_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's users ranked by events, then by who reached the count first."""
    return ranking.rank_users_by_activity(read_shop_events(spark, tables_dir))


def top_users_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most active users."""
    return ranking.top_users_per_period(read_shop_events(spark, tables_dir), 10)


def top_user_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's top ten as one ordered list."""
    return ranking.top_user_lists(read_shop_events(spark, tables_dir), 10)


def ever_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user who entered a day's running top ten, with the moment of entry."""
    return ranking.ever_top_users(read_shop_events(spark, tables_dir), 10)


def trending_time_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly slot, the busiest admitted top-ten user's events in it."""
    return trending.trending_time_slots(read_shop_events(spark, tables_dir), 10, "1 hour", "1 day", "ever")


def trending_time_slots_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly slot, the busiest of the day's final top ten in it."""
    return trending.trending_time_slots(read_shop_events(spark, tables_dir), 10, "1 hour", "1 day", "final")


def join_slots_within_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted users paired with their hourly slots of that day from admission on."""
    return trending.join_slots_within_period(read_shop_events(spark, tables_dir), 10)


def latest_slot_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest hourly slot and their count in it."""
    return trending.latest_slot_per_user(read_shop_events(spark, tables_dir), "1 hour")


def join_latest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest top-ten day joined with their latest slot inside it."""
    return trending.join_latest_tables(read_shop_events(spark, tables_dir), 10)


def busiest_slot_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trending hour."""
    return trending.busiest_slot_per_period(trending_time_slots(spark, tables_dir))


# --- approximate answers -------------------------------------------------------------------------


def hourly_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per hour from mergeable HLL sketches."""
    return approx.distinct_users_estimate(read_shop_events(spark, tables_dir), "1 hour", "window_start", 14)


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day, merged from hourly sketches."""
    return approx.daily_users_from_hourly_sketches(read_shop_events(spark, tables_dir), 16)


def top_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated top-ten users per day with bounded count error."""
    return approx.top_users_estimate(read_shop_events(spark, tables_dir), 10)


# --- published records ---------------------------------------------------------------------------


def _published(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Write keyed records to a new folder and return what it holds."""
    path = new_run_dir(spark, name)
    sinks.write_keyed_records(records, path)
    return spark.read.schema(records.schema).parquet(path)


def keyed_sink_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-view window counts as (label, 8-byte count) records."""
    use_utc(spark)
    return _published(spark, sinks.product_view_records(product_views_per_window(spark, tables_dir)), "product-view-records")


def keyed_sink_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-user window counts as decimal-text records."""
    records = sinks.window_count_records(active_users_per_window(spark, tables_dir), "users")
    return _published(spark, records, "active-user-records")


def metric_records_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, GMV and trending slots as tagged decimal-text records."""
    users = sinks.window_count_records(active_users_per_window(spark, tables_dir), "users")
    gmv = sinks.gmv_records(gmv_total(spark, tables_dir))
    slots = sinks.trending_slot_records(trending_time_slots(spark, tables_dir))
    return (
        users.select(F.lit("active_users").alias("metric"), "key", "value")
        .unionByName(gmv.select(F.lit("gmv").alias("metric"), "key", "value"))
        .unionByName(slots.select(F.lit("trending_slots").alias("metric"), "key", "value"))
    )


def trace_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending metric's human-readable trace lines."""
    events = read_shop_events(spark, tables_dir)
    joined = trending.join_slots_within_period(events, 10)
    slots = joined.groupBy("slot_start_ms").agg(F.max("slot_events").alias("max_user_events"))
    path = new_run_dir(spark, "trace")
    sinks.write_text_lines(sinks.trace_lines(joined, slots), path)
    return spark.read.text(path).select(F.col("value").alias("line"))



def top_users_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most active users as published again after every record."""
    return list_changelog.top_users_changelog(read_shop_events(spark, tables_dir))


def flatten_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user of every published top list."""
    return list_changelog.flatten_lists(top_users_changelog(spark, tables_dir))
