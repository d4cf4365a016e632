"""What users do over time: visits, what they view next, and whether they come back.

A crawler account can hold a tenth of all records, so no step puts a user's
records into one task.  They are first brought down to one or two rows per
user and stretch of time, and only those are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.windows import duration_micros, window_start_micros
from shoplens.operators.events import PRODUCT_VIEW, successful_orders_predicate

SILENCE = "30 minutes"
#: Stretch of time within which one task puts a user's views in order.
VIEW_STRETCH = "1 minute"
MONDAY_MICROS = 4 * duration_micros("1 day")  # 1970-01-05, the first Monday after the epoch


def user_visits(records: DataFrame, silence: str = SILENCE, copies: bool = False) -> DataFrame:
    """Each user's visits: records with no more than ``silence`` between one and the next.

    Records in one epoch-aligned stretch as long as ``silence`` always belong to
    one visit, so they are summed up before a user's stretches are put in order.
    ``records`` are typed events.  With ``copies``, rows that are equal in every
    column are one record; they are dropped after the shuffle that the sums need.
    """
    order = successful_orders_predicate()
    records = records.where(F.col("user_id").isNotNull()).withColumn("stretch", window_start_micros("ts", silence))
    if copies:
        records = records.repartition("user_id", "stretch").distinct()
    stretches = (
        records.groupBy("user_id", "stretch")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("event_name") == PRODUCT_VIEW, 1)).alias("product_views"),
            F.count(F.when(order, 1)).alias("orders"),
            F.coalesce(F.sum(F.when(order, F.col("amount").cast("bigint"))), F.lit(0)).alias("order_value"),
        )
    )
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_time))
    begins = F.when(gap <= duration_micros(silence), 0).otherwise(1)
    numbered = stretches.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_time))
    return (
        numbered.groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("visit_start"),
            F.max("last_ts").alias("visit_end"),
            *[F.sum(c).alias(c) for c in ("records", "product_views", "orders", "order_value")],
        )
        .drop("visit")
    )


def next_product_views(records: DataFrame, n: int = 10, within: str = SILENCE) -> DataFrame:
    """Per product, the ``n`` products that most users view right after it.

    ``records`` are typed events without copies.  Within a short stretch of
    time a user's views are put in order by one task; the first and last view
    of each stretch then link the stretches.
    """
    order = ("ts", "src_partition", "src_offset")
    views = records.where((F.col("event_name") == PRODUCT_VIEW) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    views = views.select("user_id", "product_id", *order, window_start_micros("ts", VIEW_STRETCH).alias("stretch"))
    following = F.struct("product_id", "ts")
    inside = Window.partitionBy("user_id", "stretch").orderBy(*order)
    placed = views.withColumn("next", F.lead(following).over(inside)).withColumn("place", F.row_number().over(inside))
    ends = placed.where(F.col("next").isNull() | (F.col("place") == 1))
    linked = ends.withColumn("beyond", F.lead(following).over(Window.partitionBy("user_id").orderBy(*order)))
    steps = placed.where(F.col("next").isNotNull()).select("user_id", "product_id", "ts", "next").union(
        linked.where(F.col("next").isNull() & F.col("beyond").isNotNull()).select("user_id", "product_id", "ts", "beyond")
    )
    soon = F.unix_micros("next.ts") - F.unix_micros("ts") <= duration_micros(within)
    pairs = steps.where(soon & (F.col("product_id") != F.col("next.product_id"))).select(
        "product_id", F.col("next.product_id").alias("next_product_id"), "user_id"
    )
    users = pairs.distinct().groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("users"))
    best = Window.partitionBy("product_id").orderBy(F.col("users").desc(), F.col("next_product_id").asc())
    return users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def weekly_retention(records: DataFrame) -> DataFrame:
    """Of the users first seen in each week, how many have a record in that and each later week.

    Weeks begin on Monday, 00:00 UTC.  Repeated records change nothing, so
    copies may be among ``records``.
    """
    shifted = F.unix_micros("ts") - F.lit(MONDAY_MICROS)
    week = F.timestamp_micros(F.unix_micros("ts") - F.pmod(shifted, F.lit(duration_micros("1 week"))))
    weeks = records.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
    counts = active.groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    cohort = F.max(F.when(F.col("active_week") == F.col("cohort_week"), F.col("active_users")))
    return counts.select(
        "cohort_week", "active_week", cohort.over(Window.partitionBy("cohort_week")).alias("cohort_users"), "active_users"
    )
