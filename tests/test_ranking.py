"""Which records are looked at to tell who enters a day's running top list."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from shoplens.operators.ranking import _contending_records, ever_top_users, user_records

DAY = datetime(2026, 3, 2, tzinfo=UTC)


def test_users_who_stay_behind_are_left_out(spark):
    """Two users lead with three records each; of the many who follow, only one gets further."""
    rows = [(minute, user) for minute in (0, 1, 2) for user in ("a", "b")]
    rows += [(60 + i, f"once-{i}") for i in range(300)]
    rows += [(400 + i, "late") for i in range(4)] + [(500, None)]
    events = spark.createDataFrame(
        [(DAY + timedelta(minutes=minute), 0, i, user) for i, (minute, user) in enumerate(rows)],
        "ts timestamp, src_partition int, src_offset long, user_id string",
    )
    users = user_records(events)
    assert {r.user_id for r in _contending_records(users, 2).collect()} == {"a", "b", "late"}
    admitted = {r.user_id: r.at for r in ever_top_users(events, 2).selectExpr("user_id", "unix_seconds(admitted_at) as at").collect()}
    start = int(DAY.timestamp())
    assert admitted == {"a": start, "b": start, "late": start + 403 * 60}
