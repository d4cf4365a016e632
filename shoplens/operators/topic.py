"""Operators on the raw topic: envelope records, payload decoding and offsets.

The topic frame has the record envelope columns ``key, value, topic,
partition, offset, timestamp``.  Rows sharing ``(topic, partition, offset)``
are one record delivered more than once and are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.codec import checked_payload, is_plain, parse_payload, plain_event
from shoplens.operators.changelog import latest_by_key
from shoplens.operators.events import successful_orders_predicate
from shoplens.sources.tables import EVENT_COLUMNS, EVENT_LOG_RECORD_KEY, PAYLOAD_FIELDS

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
# Reader group of the metrics application in the offset log.
METRICS_GROUP = "shop-metrics"
# Reread stretches of the topic are matched to records by blocks of 2^12 offsets.
OFFSET_BLOCK_BITS = 12
RECORDS_PER_TASK = 200_000


def event_source(topic: DataFrame) -> DataFrame:
    """Every record of the topic once, envelope unchanged (tombstones and null keys kept).

    Copies of a record are equal in every column, so a distinct over the
    envelope drops exactly the copies.  Few records have any, so they are
    brought together by position first: a task then remembers no more than
    about ``RECORDS_PER_TASK`` payloads, however long the topic and however
    large its files are.
    """
    tasks = max(int(topic.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-topic.count() // RECORDS_PER_TASK))
    return topic.select(*ENVELOPE_COLUMNS).repartition(tasks, *EVENT_LOG_RECORD_KEY).distinct()


def label_payloads(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the payload is valid) and ``_event``, the typed fields of a valid payload.

    Each payload is read once.  ``_parsed`` is only kept for payloads that
    aren't plain, and only these go through the general checks.
    """
    value, plain = F.col("value"), F.col("_is_plain")
    parsed = records.withColumn("_is_plain", is_plain(value)).withColumn("_parsed", F.when(~plain, parse_payload(value)))
    checked = parsed.withColumn("_checked", F.when(~plain, checked_payload(value, F.col("_parsed"))))
    return checked.withColumns({
        "reason": F.col("_checked.reason"),
        "_event": F.when(plain, plain_event(value)).otherwise(F.col("_checked.event")),
    }).drop("_checked")


def fail_on_invalid(labelled: DataFrame) -> DataFrame:
    """The labelled records, but an invalid one stops whatever job reads it."""
    place = F.concat_ws(" ", F.lit("invalid payload at"), "topic", "partition", "offset", F.lit("-"), "reason")
    return labelled.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(place).cast("string")))


def _split(labelled: DataFrame, keep_valid: bool, columns: list) -> DataFrame:
    """Keep valid (or invalid) rows as ``columns``.

    The split is a generator over a zero- or one-element array, so the
    optimizer cannot push it below the projection that parses the payload and
    parse it a second time.
    """
    wanted = F.col("reason").isNull() if keep_valid else F.col("reason").isNotNull()
    return labelled.select(F.inline(F.when(wanted, F.array(F.struct(*columns))).otherwise(F.array())))


def checked(topic: DataFrame, quarantine: str | None = None) -> DataFrame:
    """The labelled records of the topic.

    An invalid one stops whatever job reads them.  With ``quarantine``, a new
    folder, invalid records are written there first and stop nothing.
    """
    labelled = label_payloads(topic.select(*ENVELOPE_COLUMNS))
    if quarantine is None:
        return fail_on_invalid(labelled)
    quarantined(labelled).distinct().write.parquet(quarantine)
    return labelled


def validate_events(topic: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Every record labelled valid or invalid, with a reason for invalid ones; see :func:`checked` for ``quarantine``."""
    return checked(topic, quarantine).select(
        "topic", "partition", "offset", F.col("reason").isNull().alias("valid"), "reason"
    ).distinct()


def typed_events(labelled: DataFrame) -> DataFrame:
    """Typed events from labelled records: payload fields plus envelope time and position."""
    columns = [
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ts"),
        F.col("_event"),
    ]
    events = _split(labelled, True, columns)
    return events.select(*[F.col(f"_event.{c}" if c in PAYLOAD_FIELDS else c) for c in EVENT_COLUMNS])


def decoded_records(labelled: DataFrame) -> DataFrame:
    """Every labelled record: its typed event, whether it is ``valid``, and if not, its envelope and reason as ``invalid``."""
    valid = F.col("reason").isNull()
    event = [F.col(f"_event.{c}").alias(c) for c in PAYLOAD_FIELDS]
    place = [F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), F.col("timestamp").alias("ts")]
    envelope = F.when(~valid, F.struct(*ENVELOPE_COLUMNS, "reason"))
    return labelled.select(*place, *event, envelope.alias("invalid"), valid.alias("valid"))


def decode_events(topic: DataFrame) -> DataFrame:
    """Typed events of every valid record, bound like the strict reader.

    Invalid records are left out; :func:`quarantine_bad_payloads` lists them.
    Copies are dropped first, so each payload is decoded once, and by as many
    tasks as the shuffle has, however few and large the topic's files are.
    """
    return typed_events(label_payloads(event_source(topic)))


def quarantined(labelled: DataFrame) -> DataFrame:
    """Invalid labelled records with their raw envelope and reason.

    Plain payloads are valid, so nearly all records drop out before the general checks.
    """
    return _split(labelled.where(~F.col("_is_plain")), False, [F.col(c) for c in ENVELOPE_COLUMNS] + [F.col("reason")])


def quarantine_bad_payloads(topic: DataFrame) -> DataFrame:
    """Every invalid record with its raw key and value and the reason."""
    return quarantined(label_payloads(topic.select(*ENVELOPE_COLUMNS))).distinct()


def without_erased_users(events: DataFrame, topic: DataFrame) -> DataFrame:
    """``events`` but for those that a tombstone deletes.

    A tombstone is a record with a key and no value.  It deletes what the user
    of that id, byte for byte, did up to its time, in any partition.
    """
    tombstones = topic.where("value is null and key is not null").groupBy(F.col("key").alias("erased_user"))
    tombstones = tombstones.agg(F.max("timestamp").alias("erased_until"))
    marked = events.join(tombstones, F.col("user_id").cast("binary") == F.col("erased_user"), "left")
    return marked.where("erased_until is null or ts > erased_until").drop("erased_user", "erased_until")


def compact_event_log(topic: DataFrame) -> DataFrame:
    """Log compaction: the latest record per (topic, partition, key); tombstones delete.

    Records without a key are not compacted and give no row.  This is the
    topic read as a latest-value table (:func:`latest_by_key`).
    """
    keyed = topic.where(F.col("key").isNotNull())
    latest = latest_by_key(
        keyed,
        key=["topic", "partition", "key"],
        order=["offset"],
        value_cols=["timestamp", "value"],
        delete_when=F.col("value").isNull(),
    )
    return latest.select("topic", "partition", "key", "offset", "timestamp", "value")


def redelivery_report(topic: DataFrame) -> DataFrame:
    """Per topic partition: delivered rows, records, redelivered copies and producer retries.

    A copy repeats a record (same offset); a producer retry is a record that
    repeats an earlier record's key, value and timestamp at a new offset.
    Tombstones (null value) and records without a key are counted as well.
    All counts are partial aggregations, so a record copied very often
    collapses before the shuffle.
    """
    delivered = topic.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("delivered"))
    records = event_source(topic)
    same_payload = records.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("_n")
    )
    retries = same_payload.groupBy("topic", "partition").agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("producer_retries")
    )
    per_record = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
    )
    report = delivered.join(per_record, on=["topic", "partition"]).join(retries, on=["topic", "partition"])
    return report.select(
        "topic",
        "partition",
        "delivered",
        "records",
        (F.col("delivered") - F.col("records")).alias("copies"),
        "producer_retries",
        "tombstones",
        "null_keys",
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): by commit time, ties to the larger offset.

    A rewind (a commit lower than an earlier one) is honoured.
    """
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )


def partition_bounds(topic: DataFrame) -> DataFrame:
    """Smallest offset and log end offset (largest + 1) of every topic partition."""
    return topic.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end_offset")
    )


def consumer_lag(offsets: DataFrame, topic: DataFrame) -> DataFrame:
    """Per group and partition: last committed offset, log end offset and lag."""
    commits = latest_commits(offsets)
    ends = partition_bounds(topic).select("topic", "partition", "log_end_offset")
    joined = commits.join(ends, on=["topic", "partition"], how="left")
    return joined.select(
        "group_id", "topic", "partition", "committed_offset", "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_start_offsets(offsets: DataFrame, topic: DataFrame, group_id: str = METRICS_GROUP) -> DataFrame:
    """Where ``group_id`` resumes in each partition: its latest commit, else the partition's start."""
    commits = latest_commits(offsets.where(F.col("group_id") == group_id)).drop("group_id")
    bounds = partition_bounds(topic).select("topic", "partition", "first_offset")
    joined = bounds.join(commits, on=["topic", "partition"], how="left")
    return joined.select(
        "topic",
        "partition",
        F.coalesce("committed_offset", "first_offset").alias("start_offset"),
        F.col("committed_offset").isNotNull().alias("from_commit"),
    )


def resume_backlog_events(offsets: DataFrame, topic: DataFrame, group_id: str = METRICS_GROUP) -> DataFrame:
    """Typed events not yet processed by ``group_id``: at or after its resume offset."""
    starts = resume_start_offsets(offsets, topic, group_id).select("topic", "partition", "start_offset")
    # One row per partition: small and bounded by the topic's partition count.
    pending = topic.join(F.broadcast(starts), on=["topic", "partition"], how="inner").where(
        F.col("offset") >= F.col("start_offset")
    )
    return decode_events(pending.drop("start_offset"))


def value_counted_twice(offsets: DataFrame, topic: DataFrame, group_id: str = METRICS_GROUP) -> DataFrame:
    """Per partition: rewinds of ``group_id``, records it read again, and the order value it counted again.

    The group reads from the partition's start to its first commit, then from
    each commit to the next if that is higher; a lower one is a rewind.  Only
    records in stretches read more than once are decoded.
    """
    position = ["topic", "partition"]
    commits = offsets.where(F.col("group_id") == group_id).select(*position, "commit_ts", "committed_offset").distinct()
    before = F.lag("committed_offset").over(Window.partitionBy(*position).orderBy("commit_ts", "committed_offset"))
    commits = commits.withColumn("before", before)
    rewinds = commits.groupBy(*position).agg(F.count(F.when(F.col("committed_offset") < F.col("before"), 1)).alias("rewinds"))

    starts = partition_bounds(topic).select(*position, "first_offset")
    reads = commits.join(starts, position).withColumn("start", F.coalesce("before", "first_offset"))
    ends = F.array(F.struct(F.col("start").alias("start"), F.lit(1).alias("change")), F.struct(F.col("committed_offset").alias("start"), F.lit(-1).alias("change")))
    changes = reads.where(F.col("start") < F.col("committed_offset")).select(*position, F.inline(ends))
    changes = changes.groupBy(*position, "start").agg(F.sum("change").alias("change"))
    along = Window.partitionBy(*position).orderBy("start")
    stretches = changes.select(*position, "start", F.lead("start").over(along).alias("end"), F.sum("change").over(along).alias("reads"))
    blocks = F.sequence(F.shiftright("start", OFFSET_BLOCK_BITS), F.shiftright(F.col("end") - 1, OFFSET_BLOCK_BITS))
    stretches = stretches.where(F.col("reads") > 1).withColumn("block", F.explode(blocks))

    records = topic.select(*position, "offset", "value", F.shiftright("offset", OFFSET_BLOCK_BITS).alias("block"))
    reread = records.join(stretches, [*position, "block"]).where("offset >= start and offset < end")
    labelled = label_payloads(reread.select(*position, "offset", "value", "reads"))
    event = F.when(F.col("reason").isNull(), F.col("_event")).alias("event")
    events = labelled.select(*position, "offset", "reads", event).distinct().select(*position, "reads", "event.*")
    extra = F.when(successful_orders_predicate(), F.col("amount") * (F.col("reads") - 1))
    again = events.groupBy(*position).agg(F.count(F.lit(1)).alias("reread_records"), F.sum(extra).alias("extra_gmv"))
    zero = F.lit(0).cast("bigint")
    return rewinds.join(again, position, "left").select(
        *position, "rewinds", *[F.coalesce(c, zero).alias(c) for c in ("reread_records", "extra_gmv")]
    )
