"""Trending time slots: per slot, the busiest admitted top user's event count.

The metric counts events per user and slot (an hour by default) and offers,
for each user admitted to a period's (a day's) top ``n``, their count in every
slot of that period that ends after the admission.  Each slot reports the
largest offer.  Slots are never compared with each other.

Two membership rules are offered:

* ``"ever"`` (the default) -- users who entered the *running* top ``n`` at any
  moment, from the moment they entered (:func:`ever_top_users`);
* ``"final"`` -- the period's final top ``n``, for every slot of the period.

The slot must divide the period, so a slot never straddles two periods.

Joins are equi-joins on ``(user_id, period_start)``; a user's slots in other
periods are never paired, so the join output is bounded by the slot counts.
Spark chooses broadcast or shuffle from the measured size of the admitted
users; nothing is broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.windows import duration_micros, window_start
from shoplens.operators.ranking import (
    TOP_N,
    admissions,
    counts_of_users,
    top_of_counts,
    user_records,
)


def _check_sizes(period: str, slot: str) -> None:
    if duration_micros(period) % duration_micros(slot) != 0:
        raise ValueError(f"slot {slot!r} must divide period {period!r}")


def slot_counts(events: DataFrame, slot: str = "1 hour", period: str = "1 day") -> DataFrame:
    """Records per (user, slot), with the slot's period: the right side of the join."""
    return _slot_counts(user_records(events, period), slot, period)


def _slot_counts(users: DataFrame, slot: str, period: str) -> DataFrame:
    _check_sizes(period, slot)
    counts = (
        users.groupBy("user_id", "period_start", window_start("ts", slot).alias("slot_start"))
        .agg(F.count(F.lit(1)).alias("slot_events"))
    )
    return counts.withColumn(
        "slot_end", F.timestamp_micros(F.unix_micros("slot_start") + F.lit(duration_micros(slot)))
    )


def join_slots_within_period(
    events: DataFrame, n: int = TOP_N, slot: str = "1 hour", period: str = "1 day", copies: bool = True
) -> DataFrame:
    """Admitted users paired with their slot counts in the admission period, from admission on."""
    return join_slots_of_users(user_records(events, period, copies), n, slot, period)


def join_slots_of_users(users: DataFrame, n: int = TOP_N, slot: str = "1 hour", period: str = "1 day") -> DataFrame:
    """:func:`join_slots_within_period` over prepared :func:`user_records`, which it reads three times."""
    admitted = admissions(users, n)
    slots = _slot_counts(users, slot, period)
    joined = admitted.join(slots, on=["user_id", "period_start"], how="inner").where(
        F.col("slot_end") > F.col("admitted_at")
    )
    return joined.select(
        "user_id", "period_start", F.unix_millis("slot_start").alias("slot_start_ms"), "slot_events"
    )


def trending_time_slots(
    events: DataFrame,
    n: int = TOP_N,
    slot: str = "1 hour",
    period: str = "1 day",
    membership: str = "ever",
    copies: bool = True,
) -> DataFrame:
    """Per slot, the largest event count in it of any admitted top user; ``events`` may only hold copies with ``copies``."""
    if membership == "ever":
        offers = join_slots_within_period(events, n, slot, period, copies)
    elif membership == "final":
        users = user_records(events, period, copies)
        top = top_of_counts(counts_of_users(users), n).select("period_start", "user_id")
        offers = top.join(_slot_counts(users, slot, period), on=["user_id", "period_start"], how="inner").select(
            "user_id", "period_start", F.unix_millis("slot_start").alias("slot_start_ms"), "slot_events"
        )
    else:
        raise ValueError(f"membership must be 'ever' or 'final', not {membership!r}")
    return offers.groupBy("slot_start_ms").agg(F.max("slot_events").alias("max_user_events"))


def busiest_slot_per_period(slots: DataFrame, period: str = "1 day") -> DataFrame:
    """Each period's slot with the largest trending value (ties: the earliest slot)."""
    with_period = slots.withColumn(
        "period_start", window_start(F.timestamp_millis("slot_start_ms"), period)
    )
    best = with_period.groupBy("period_start").agg(
        F.max(F.struct("max_user_events", (-F.col("slot_start_ms")).alias("neg_slot"))).alias("best")
    )
    return best.select(
        "period_start",
        (-F.col("best.neg_slot")).alias("slot_start_ms"),
        F.col("best.max_user_events").alias("max_user_events"),
    )


def latest_slot_per_user(events: DataFrame, slot: str = "1 hour") -> DataFrame:
    """Per user, the slot of their last record and their record count in it.

    The upsert-by-user table: a newer slot replaces the user's older one.
    """
    return _latest_slot(user_records(events, "1 day"), slot)


def _latest_slot(records: DataFrame, slot: str) -> DataFrame:
    last = records.groupBy("user_id").agg(
        F.max_by(window_start("ts", slot), F.struct("ts", "src_partition", "src_offset")).alias("slot_start")
    )
    counts = records.groupBy("user_id", window_start("ts", slot).alias("slot_start")).agg(
        F.count(F.lit(1)).alias("slot_events")
    )
    return last.join(counts, on=["user_id", "slot_start"], how="inner").select(
        "user_id", F.unix_millis("slot_start").alias("slot_start_ms"), "slot_events"
    )


def join_latest_tables(
    events: DataFrame, n: int = TOP_N, slot: str = "1 hour", period: str = "1 day"
) -> DataFrame:
    """Each user's latest admitted period joined with their latest slot, kept when the slot lies in it."""
    users = user_records(events, period)
    admitted = admissions(users, n)
    left = admitted.groupBy("user_id").agg(F.max("period_start").alias("period_start"))
    right = _latest_slot(users, slot)
    period_us = F.lit(duration_micros(period))
    slot_us = F.lit(duration_micros(slot))
    joined = left.join(right, on="user_id", how="inner")
    start_us = F.col("slot_start_ms") * F.lit(1_000)
    inside = (start_us >= F.unix_micros("period_start")) & (
        start_us + slot_us <= F.unix_micros("period_start") + period_us
    )
    return joined.where(inside).select("user_id", "period_start", "slot_start_ms", "slot_events")
