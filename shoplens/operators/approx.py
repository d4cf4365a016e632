"""Approximate distinct users and heavy users from mergeable sketches.

All estimates come from sketches that Spark builds with partial aggregation:
each map task sends one fixed-size sketch per group, never the group's rows,
and sketches of finer groups merge into coarser ones.

* Distinct users use HyperLogLog (``hll_sketch_agg``) with ``2^lg_k``
  registers; the relative standard error is about ``1.04 / sqrt(2^lg_k)``
  (0.8 % at ``lg_k = 14``, 0.4 % at 16).  Small counts are exact.
* Heavy users use a frequent-items sketch (``approx_top_k``).  Its counts are
  upper bounds that exceed the true count by at most ``3.5 / M`` of the group's
  rows for a map of ``M`` slots (``M`` is the next power of two at or above
  the tracked items), so 10,000 tracked items bound the error by about
  0.02 % of the day's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.windows import window_start
from shoplens.operators.events import distinct_records, drop_null_records

TRACKED_ITEMS = 10_000
# Users are prefixed before they enter a sketch: the empty string is a user here, but sketches skip it.


def distinct_users_estimate(events: DataFrame, size: str, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null users per tumbling window of ``size``.

    Copies of a record carry the same user, so no deduplication is needed.
    """
    users = drop_null_records(events.select("ts", "user_id"))
    sketches = users.groupBy(window_start("ts", size).alias(name)).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k).alias("_sketch")
    )
    return sketches.select(name, F.hll_sketch_estimate("_sketch").cast("double").alias("estimated_users"))


def daily_users_from_hourly_sketches(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per UTC day, merging hourly sketches.

    Hourly sketches are what a live job keeps anyway; a day's estimate is
    their union, so no pass over the day's raw rows is needed.
    """
    users = drop_null_records(events.select("ts", "user_id"))
    hourly = users.groupBy(window_start("ts", "1 hour").alias("hour")).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k).alias("_sketch")
    )
    daily = hourly.groupBy(window_start("hour", "1 day").alias("period_start")).agg(
        F.hll_union_agg("_sketch").alias("_sketch")
    )
    return daily.select("period_start", F.hll_sketch_estimate("_sketch").cast("double").alias("estimated_users"))


def top_users_estimate(events: DataFrame, n: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Estimated ``n`` most active users per UTC day with their estimated event counts.

    Records are deduplicated first (copies would inflate counts); the sketch
    then replaces the exact per-user count table.
    """
    users = distinct_records(drop_null_records(events.select("src_partition", "src_offset", "ts", "user_id")))
    tops = users.groupBy(window_start("ts", "1 day").alias("period_start")).agg(
        F.expr(f"approx_top_k(user_id, {int(n)}, {int(tracked)})").alias("_top")
    )
    return tops.select("period_start", F.inline("_top")).select(
        "period_start", F.col("item").alias("user_id"), F.col("count").cast("double").alias("estimated_events")
    )
