"""Keyed and windowed aggregations over typed events.

All of them are plain ``groupBy`` aggregations, so Spark plans a partial
(map-side) aggregation before the shuffle: a hot key such as the single GMV
key or the crawler account sends one row per map task, not one per event.

Counting and summing aggregations need one row per record, so they run on
:func:`~shoplens.operators.events.distinct_records`.  Idempotent ones --
distinct counts, maxima, earliest and latest -- give the same answer on
redelivered copies and skip that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.records import user_window_record
from shoplens.functions.windows import (
    day_start,
    duration_micros as _us,
    window_end,
    window_start,
    window_start_millis,
)
from shoplens.operators.events import (
    ORDER,
    PRODUCT_VIEW,
    distinct_records,
    drop_null_records,
    successful_orders_predicate,
)


def tumbling_window(df: DataFrame, size: str = "5 seconds", ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window of ``ts``."""
    return df.withColumn("window_start", window_start(ts, size)).withColumn("window_end", window_end(ts, size))


def windowed_count_by_key(
    df: DataFrame, size: str, keys: Sequence[str] = (), name: str = "count", ts: str = "ts"
) -> DataFrame:
    """Rows per (window, keys); empty windows give no row."""
    return (
        df.groupBy(window_start(ts, size).alias("window_start"), *keys)
        .agg(F.count(F.lit(1)).alias(name))
        .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(_us(size))))
    )


def product_views_per_window(events: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Product views per tumbling window over all products (null users count)."""
    views = distinct_records(events.where(F.col("event_name") == PRODUCT_VIEW).select("src_partition", "src_offset", "ts"))
    return windowed_count_by_key(views, size, name="views").select("window_start", "window_end", "views")


def distinct_users_per_window(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Exact distinct non-null users per tumbling window, over all event names.

    Copies of a record carry the same user, so no record deduplication is
    needed: the distinct pairs (window, user) are computed with a partial
    aggregation and then counted per window.
    """
    pairs = (
        drop_null_records(events.select("ts", "user_id"))
        .select(window_start("ts", size).alias("window_start"), "user_id")
        .distinct()
    )
    return (
        pairs.groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(_us(size))))
        .select("window_start", "window_end", "users")
    )


def first_seen_in_window(events: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Each user's earliest record (in record order) per tumbling window."""
    users = drop_null_records(events.select("src_partition", "src_offset", "ts", "user_id"))
    first = users.groupBy(window_start("ts", size).alias("window_start"), "user_id").agg(
        F.min(F.struct("ts", "src_partition", "src_offset")).alias("first")
    )
    return first.select(
        "window_start", "user_id", "first.src_partition", "first.src_offset", "first.ts"
    )


def count_by_derived_key(events: DataFrame, key: Column, name: str = "records") -> DataFrame:
    """Count records per a key computed from each row, with no window state."""
    rows = distinct_records(events.select("src_partition", "src_offset", key.alias("_key")))
    return rows.groupBy("_key").agg(F.count(F.lit(1)).alias(name))


def sum_by_key(events: DataFrame, key: str = "event_name", value: str = "amount") -> DataFrame:
    """64-bit totals of a 32-bit value per key; null keys and values are skipped."""
    rows = distinct_records(
        events.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select("src_partition", "src_offset", key, value)
    )
    return rows.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"), F.count(F.lit(1)).alias("orders")
    )


def qualifying_orders(events: DataFrame) -> DataFrame:
    """Successful orders with an amount: the records the merchandise value adds."""
    return events.where(successful_orders_predicate() & F.col("amount").isNotNull())


def gmv_total(events: DataFrame) -> DataFrame:
    """All-time merchandise value: one row ``('order', sum)``, none if no order qualifies.

    Grouping by the event name (always ``'order'`` here) makes an empty input
    give zero rows instead of a null total.
    """
    orders = distinct_records(qualifying_orders(events).select("src_partition", "src_offset", "event_name", "amount"))
    return orders.groupBy("event_name").agg(F.sum(F.col("amount").cast("bigint")).alias("gmv"))


def gmv_by_location(events: DataFrame) -> DataFrame:
    """Merchandise value and order count per exact location (null is a group)."""
    orders = distinct_records(qualifying_orders(events).select("src_partition", "src_offset", "location", "amount"))
    return orders.groupBy("location").agg(
        F.sum(F.col("amount").cast("bigint")).alias("gmv"), F.count(F.lit(1)).alias("orders")
    )


def max_by_key(events: DataFrame, key: str = "location", value: str = "amount", floor: int = 0) -> DataFrame:
    """Highest value ever seen per key, never below ``floor``.  Idempotent, so no dedup."""
    rows = events.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(key).agg(
        F.greatest(F.max(F.col(value).cast("bigint")), F.lit(floor).cast("bigint")).alias("max_amount")
    )


def current_max_by_key(events: DataFrame, key: str = "location", value: str = "amount") -> DataFrame:
    """Per key, the largest of the users' *current* values.

    A user's current value and key come from their latest record (record order)
    with a non-null value, so an older value no longer counts once replaced.
    Users whose current key is null are skipped.
    """
    latest = (
        events.where(F.col("user_id").isNotNull() & F.col(value).isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct(key, value), F.struct("ts", "src_partition", "src_offset")).alias("cur"))
        .select("user_id", F.col(f"cur.{key}").alias(key), F.col(f"cur.{value}").alias(value))
    )
    return (
        latest.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.col(value).cast("bigint")).alias("max_current_amount"), F.count(F.lit(1)).alias("users"))
    )


def period_user_counts(events: DataFrame, period: str = "1 day") -> DataFrame:
    """Each user's final event count and last event time per period."""
    users = distinct_records(drop_null_records(events.select("src_partition", "src_offset", "ts", "user_id")))
    return users.groupBy(window_start("ts", period).alias("period_start"), "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts")
    )


def user_slot_counts(events: DataFrame, slot: str = "1 hour") -> DataFrame:
    """Events per (user, slot) for non-null users."""
    users = distinct_records(drop_null_records(events.select("src_partition", "src_offset", "ts", "user_id")))
    return users.groupBy(window_start("ts", slot).alias("slot_start"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def user_window_records(events: DataFrame, slot: str = "1 hour") -> DataFrame:
    """The per-user slot count as a ``struct(user_id, count, started, ended)`` record."""
    counts = user_slot_counts(events, slot)
    started = F.unix_millis("slot_start")
    return counts.select(
        user_window_record(F.col("user_id"), F.col("events"), started, started + F.lit(_us(slot) // 1000)).alias(
            "record"
        )
    )


def event_counts_by_name(events: DataFrame) -> DataFrame:
    """Records and distinct users per exact event name, null being its own name."""
    rows = distinct_records(events.select("src_partition", "src_offset", "event_name", "user_id"))
    return rows.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct users per UTC day."""
    pairs = (
        drop_null_records(events.select("ts", "user_id"))
        .select(day_start("ts").alias("period_start"), "user_id")
        .distinct()
    )
    return pairs.groupBy("period_start").agg(F.count(F.lit(1)).alias("users"))


def product_views_by_product(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Product views per (product, window); views without a product are skipped."""
    views = distinct_records(
        events.where((F.col("event_name") == PRODUCT_VIEW) & F.col("product_id").isNotNull()).select(
            "src_partition", "src_offset", "ts", "product_id"
        )
    )
    return views.groupBy(window_start("ts", size).alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("views")
    )


def window_starts_millis(df: DataFrame, ts: str, sizes: dict[str, str]) -> DataFrame:
    """Add ``<name>_start_ms``/``<name>_end_ms`` columns for each named window size."""
    out = df
    for name, size in sizes.items():
        start = window_start_millis(ts, size)
        out = out.withColumn(f"{name}_start_ms", start).withColumn(
            f"{name}_end_ms", start + F.lit(_us(size) // 1000)
        )
    return out


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC day, distinct users at each funnel step and the step-to-step conversion.

    Steps are matched exactly by event name: ``productView`` (viewed),
    ``addToCart`` (carted) and a successful ``order`` (ordered).  A user counts
    at a step when they have at least one such event that day, whatever their
    other steps.  Distinct counts are idempotent, so copies need no dedup.
    """
    users = drop_null_records(events.select("ts", "user_id", "event_name", "order_status"))
    step = (
        F.when(F.col("event_name") == PRODUCT_VIEW, F.lit("viewed"))
        .when(F.col("event_name") == "addToCart", F.lit("carted"))
        .when(successful_orders_predicate(), F.lit("ordered"))
    )
    pairs = (
        users.select(day_start("ts").alias("period_start"), "user_id", step.alias("step"))
        .where(F.col("step").isNotNull())
        .distinct()
    )
    daily = pairs.groupBy("period_start").agg(
        F.count(F.when(F.col("step") == "viewed", 1)).alias("viewed"),
        F.count(F.when(F.col("step") == "carted", 1)).alias("carted"),
        F.count(F.when(F.col("step") == "ordered", 1)).alias("ordered"),
    )
    return daily.select(
        "period_start",
        "viewed",
        "carted",
        "ordered",
        F.when(F.col("viewed") > 0, F.col("carted") / F.col("viewed")).alias("cart_rate"),
        F.when(F.col("carted") > 0, F.col("ordered") / F.col("carted")).alias("order_rate"),
    )


def orders_by_status_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and exact order status (null is a status), order records and their amount.

    Status variants (case, padding) stay separate, which makes the breakdown a
    data-quality view as well as a business one.
    """
    orders = distinct_records(
        events.where(F.col("event_name") == ORDER).select("src_partition", "src_offset", "ts", "order_status", "amount")
    )
    return orders.groupBy(day_start("ts").alias("period_start"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
        F.count("amount").alias("with_amount"),
    )
