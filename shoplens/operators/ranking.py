"""Ranking users by activity, top-N per period and running top-N membership.

Order within a period: more events first, then the user who reached that
count first (smaller last event time), then ``user_id`` by code point.

Scale notes:

* ``top_users_per_period`` filters ``row_number() <= n`` directly, which Spark
  plans as a ``WindowGroupLimit``: every map task forwards at most ``n`` rows
  per period, so a period with millions of users never lands in one task.
* ``rank_users_by_activity`` ranks *every* user with the staged ordinal of
  :mod:`shoplens.operators.ordered` (buckets by event count, then by second of
  the last event) instead of one window over the whole day.
* ``ever_top_users`` leaves out records that can't change who is in the top
  ``n``, numbers the others by user and stretch of time -- so a crawler
  account's day is split -- and then keeps the first ``n`` users per (day, k),
  again a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.windows import window_start, window_start_micros
from shoplens.operators.aggregates import period_user_counts
from shoplens.operators.events import distinct_records, drop_null_records
from shoplens.operators.ordered import running_value

TOP_N = 10
#: Stretch of time within which one task numbers a user's records.
STRETCH = "10 minutes"
RECORD_ORDER_COLS = ("ts", "src_partition", "src_offset")


def activity_order() -> list[Column]:
    """More events first, then who reached the count first, then by id."""
    return [F.col("events").desc(), F.col("last_ts").asc(), F.col("user_id").asc()]


def rank_users_by_activity(
    events: DataFrame, period: str = "1 day"
) -> DataFrame:
    """Every (period, user) with its events, last event time and dense distinct rank."""
    counts = period_user_counts(events, period)
    ranked = running_value(
        counts,
        group=["period_start"],
        levels=[-F.col("events"), F.date_trunc("second", "last_ts")],
        order=activity_order(),
        value=None,
        how="count",
        name="rank",
    )
    return ranked.select("period_start", "user_id", "events", "last_ts", F.col("rank").cast("int"))


def top_users_per_period(events: DataFrame, n: int = TOP_N, period: str = "1 day") -> DataFrame:
    """The first ``n`` users of each period by activity; all of them if fewer."""
    return top_of_counts(period_user_counts(events, period), n)


def counts_of_users(users: DataFrame) -> DataFrame:
    """Per (period, user) events and last event time, from prepared :func:`user_records`."""
    return users.groupBy("period_start", "user_id").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))


def top_of_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows per period of a (period, user, events, last_ts) table."""
    if n <= 0:
        return counts.select(
            "period_start", "user_id", "events", "last_ts", F.lit(None).cast("int").alias("rank")
        ).where(F.lit(False))
    w = Window.partitionBy("period_start").orderBy(*activity_order())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("period_start", "user_id", "events", "last_ts", F.col("rank").cast("int"))
    )


def top_user_lists(events: DataFrame, n: int = TOP_N, period: str = "1 day") -> DataFrame:
    """Each period's top users as one list of ``(user_id, events)`` in rank order.

    Lists hold at most ``n`` entries, so collecting them is bounded.
    """
    top = top_users_per_period(events, n, period)
    return top.groupBy("period_start").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "user_id", "events"))),
            lambda e: F.struct(e["user_id"].alias("user_id"), e["events"].alias("events")),
        ).alias("users")
    )


def flatten_top_users(lists: DataFrame) -> DataFrame:
    """Expand top-user lists back to one row per user with its 1-based position."""
    return lists.select("period_start", F.posexplode("users").alias("pos", "u")).select(
        "period_start", F.col("u.user_id").alias("user_id"), F.col("u.events").alias("events"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def user_records(events: DataFrame, period: str = "1 day", copies: bool = True) -> DataFrame:
    """One row per record with a user, with its ``period_start`` and ``second``.

    Copies are dropped with a distinct over the narrow record columns; the
    branches that read these rows share that exchange.  A table that holds each
    record once needs none: without ``copies``, every branch sums up as it reads.
    """
    rows = drop_null_records(events.select(*RECORD_ORDER_COLS, "user_id"))
    rows = distinct_records(rows) if copies else rows
    return rows.withColumn("period_start", window_start("ts", period)).withColumn(
        "second", F.date_trunc("second", "ts")
    )


def ever_top_users(
    events: DataFrame, n: int = TOP_N, period: str = "1 day"
) -> DataFrame:
    """Every user who at some moment entered a period's running top ``n``.

    A user's rank can only improve on their own event.  Number each user's
    records in the period ``k = 1, 2, ...``; at their k-th record a user is in
    the running top ``n`` exactly when fewer than ``n`` users reached ``k``
    records before them.  The user is admitted at the earliest such record.
    """
    return admissions(user_records(events, period), n)


def admissions(
    users: DataFrame, n: int = TOP_N
) -> DataFrame:
    """:func:`ever_top_users` over prepared :func:`user_records` (shareable with other branches)."""
    if n <= 0:
        return users.select("period_start", "user_id", F.col("ts").alias("admitted_at")).where(F.lit(False))
    order = [F.col(c).asc() for c in RECORD_ORDER_COLS]
    inside = Window.partitionBy("period_start", "user_id", "stretch").orderBy(*order)
    numbered = _contending_records(users, n).withColumn("k", F.col("before") + F.row_number().over(inside))
    place = Window.partitionBy("period_start", "k").orderBy(*order)
    placed = numbered.withColumn("place", F.row_number().over(place)).where(F.col("place") <= n)
    return placed.groupBy("period_start", "user_id").agg(F.min("ts").alias("admitted_at"))


def _contending_records(users: DataFrame, n: int) -> DataFrame:
    """The records that can bring a user into the running top ``n``, by ``stretch`` of time, with how many the user had ``before`` it.

    Once ``n`` users have had a number of records by the end of a stretch, nobody
    else enters with as many or fewer later.  So a user's stretch is left out if it
    ends at or below what ``n`` users had in an earlier one.  The first ``n``
    users to reach any number are never left out.
    """
    users = users.withColumn("stretch", window_start_micros("ts", STRETCH))
    own = users.groupBy("period_start", "user_id", "stretch").agg(F.count(F.lit(1)).alias("own"))
    reached = own.withColumn("reached", F.sum("own").over(Window.partitionBy("period_start", "user_id").orderBy("stretch")))
    most = Window.partitionBy("period_start", "stretch").orderBy(F.col("reached").desc())
    best = reached.select("period_start", "stretch", "reached", F.row_number().over(most).alias("place")).where(F.col("place") <= n)
    bars = best.groupBy("period_start", "stretch").agg(F.max(F.when(F.col("place") == n, F.col("reached"))).alias("bar"))
    earlier = Window.partitionBy("period_start").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumn("bar", F.max("bar").over(earlier))  # one row per stretch of time
    able = reached.join(bars, ["period_start", "stretch"]).where("bar is null or reached > bar")
    able = able.select("period_start", "user_id", "stretch", (F.col("reached") - F.col("own")).alias("before"))
    return users.join(able, ["period_start", "user_id", "stretch"])
