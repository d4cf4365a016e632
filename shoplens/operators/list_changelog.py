"""Every top list that a day goes through, record by record.

After each record the day's list of most active users is published again, in
two steps if the user was counted before: first without the user, then with the
new count.  So for a moment the next user moves up, which a consumer that
remembers everyone it ever saw in a list depends on.

A day is not replayed in one go.  Its records are cut into chunks of ``chunk``
records, and each chunk is replayed on its own from what it needs to know of
the records before it:

* the count that each user of the chunk starts with, and
* the ``n`` best among all others.  These stand still for the whole chunk, so
  no list holds more of them.

A user stands still from one of their chunks to the next.  Such a stretch is
made of few aligned blocks of 1, 2, 4, ... chunks, and each block keeps its
``n`` best users; a chunk then picks from the blocks that it lies in.  No task
holds more than one chunk, or one user's chunks of a day.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.windows import duration_micros
from shoplens.operators.ordered import running_value
from shoplens.operators.ranking import RECORD_ORDER_COLS, TOP_N, activity_order, user_records
from shoplens.session import checkpoint_root

CHUNK = 20_000
#: Aligned blocks of up to 2^30 chunks.
_LEVELS = 30
_ENTRY = pa.struct([("user_id", pa.string()), ("count", pa.int64())])
_LISTS = "period_us long, src_partition int, src_offset long, step int, users array<struct<user_id: string, count: long>>"


def _standing_blocks(activity: DataFrame) -> DataFrame:
    """The aligned blocks of chunks through which a user's count stays the same, by ``level`` and ``block``."""
    ends = activity.withColumn("first", F.col("chunk") + 1).where("first < next_chunk")
    # On each level at most one block is left over at either end; the rest is made of larger ones.
    low, high = "(first + shiftleft(1L, l) - 1) div shiftleft(1L, l)", "next_chunk div shiftleft(1L, l)"
    left = f"if({low} < {high} and {low} % 2 = 1, struct(l as level, {low} as block), null)"
    right = f"if({low} < {high} and {high} % 2 = 1, struct(l as level, {high} - 1 as block), null)"
    blocks = F.expr(f"filter(flatten(transform(sequence(0, {_LEVELS}), l -> array({left}, {right}))), b -> b is not null)")
    return ends.select("period_start", F.inline(blocks), "user_id", "events", "last_ts")


def _best(rows: DataFrame, n: int, *group: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*activity_order()))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _replay(n: int, records: pa.Table, standing: pa.Table) -> pa.Table:
    """The lists of one chunk from its records and the counts that users start with."""
    counts = {u: (-c, t) for u, c, t in zip(*(standing[k].to_pylist() for k in ("user_id", "events", "last_us")), strict=True)}
    order = sorted((*count, user) for user, count in counts.items())
    steps, rows, users, numbers, ends = [], [], [], [], [0]

    def publish(row: int, step: int) -> None:
        rows.append(row)
        steps.append(step)
        best = order[:n]
        users.extend([user for _, _, user in best])
        numbers.extend([-count for count, _, _ in best])
        ends.append(len(users))

    records = records.sort_by([("ts_us", "ascending"), ("src_partition", "ascending"), ("src_offset", "ascending")])
    for row, (user, ts) in enumerate(zip(records["user_id"].to_pylist(), records["ts_us"].to_pylist(), strict=True)):
        before = counts.get(user)
        if before is not None:
            del order[bisect_left(order, (*before, user))]
            publish(row, 1)
        counts[user] = ((before[0] if before else 0) - 1, ts)
        insort(order, (*counts[user], user))
        publish(row, 2)
    of = records.select(["period_us", "src_partition", "src_offset"]).take(pa.array(rows, pa.int64()))
    entries = pa.StructArray.from_arrays([pa.array(users, pa.string()), pa.array(numbers, pa.int64())], fields=list(_ENTRY))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)
    return of.append_column("step", pa.array(steps, pa.int32())).append_column("users", lists)


def top_users_changelog(events: DataFrame, n: int = TOP_N, period: str = "1 day", chunk: int = CHUNK) -> DataFrame:
    """``period_start, src_partition, src_offset, step, users``: the top list after each record with a user.

    ``step`` 1 is the list without the user's old count, which a user's first
    record of the period has not, and 2 the one with the new count.  Users are
    in order of rank: more events first, then who got there first, then by id.
    """
    records = user_records(events, period)
    order = [F.col(c) for c in RECORD_ORDER_COLS]
    numbered = running_value(records, ["period_start"], [F.date_trunc("hour", "ts"), F.col("second")], order, None, "count", "number")
    records = numbered.select("period_start", F.expr(f"(number - 1) div {int(chunk)}").alias("chunk"), "user_id", "ts", "src_partition", "src_offset")
    checkpoint_root(events.sparkSession)
    records = records.checkpoint()  # read four times below

    by_chunk = Window.partitionBy("period_start", "user_id").orderBy("chunk")
    chunks = records.groupBy("period_start").agg((F.max("chunk") + 1).alias("chunks"))
    activity = records.groupBy("period_start", "user_id", "chunk").agg(F.count("*").alias("own"), F.max("ts").alias("last_ts"))
    activity = activity.join(chunks, "period_start").select(
        "period_start", "user_id", "chunk", "last_ts",
        F.sum("own").over(by_chunk).alias("events"),
        F.coalesce(F.lead("chunk").over(by_chunk), "chunks").alias("next_chunk"), "chunks",
    )
    starting = activity.where("next_chunk < chunks").select("period_start", F.col("next_chunk").alias("chunk"), "user_id", "events", "last_ts")

    blocks = _best(_standing_blocks(activity), n, "period_start", "level", "block")
    places = chunks.select("period_start", F.explode(F.expr("sequence(0L, chunks - 1)")).alias("chunk"))
    places = places.select("*", F.explode(F.expr(f"sequence(0, {_LEVELS})")).alias("level")).withColumn("block", F.expr("shiftright(chunk, level)"))
    still = _best(places.join(blocks, ["period_start", "level", "block"]), n, "period_start", "chunk")
    known = starting.unionByName(still.select(*starting.columns))

    # Times go through Python as numbers, which no session's time zone changes.
    period_us = F.unix_micros("period_start").alias("period_us")
    replayed = records.select(period_us, "chunk", "user_id", F.unix_micros("ts").alias("ts_us"), "src_partition", "src_offset")
    known = known.select(period_us, F.unix_micros("last_ts").alias("last_us"), *[F.col(c).alias(c) for c in ("chunk", "user_id", "events")])
    chunks_of_both = replayed.groupBy("period_us", "chunk").cogroup(known.groupBy("period_us", "chunk"))
    lists = chunks_of_both.applyInArrow(partial(_replay, n), _LISTS)
    return lists.select(F.timestamp_micros("period_us").alias("period_start"), "src_partition", "src_offset", "step", "users")


def flatten_lists(lists: DataFrame, period: str = "1 day") -> DataFrame:
    """One row per entry of every list: its record and step, ``place`` from 1, user, count and the period's bounds in milliseconds."""
    started = F.unix_millis("period_start")
    return lists.select(
        "src_partition", "src_offset", "step", F.posexplode("users").alias("place", "entry"),
        started.alias("started"), (started + F.lit(duration_micros(period) // 1000)).alias("ended"),
    ).select("src_partition", "src_offset", "step", (F.col("place") + 1).alias("place"), "entry.*", "started", "ended")
