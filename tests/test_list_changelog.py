"""Republished top lists against replaying the records one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.operators.list_changelog import flatten_lists, top_users_changelog
from shoplens.sources.tables import read_shop_events
from tests.conftest import data_dir

COLUMNS = "src_partition int, src_offset long, ts timestamp, user_id string"


def replayed(rows, n):
    """(partition, offset, step) of every list with its users, from one dictionary of counts per day."""
    days, lists = {}, {}
    for partition, offset, ts, user in sorted(set(rows), key=lambda r: (r[2], r[0], r[1])):
        counts = days.setdefault(ts.date(), {})
        for step in (1, 2):
            if step == 1 and user not in counts:
                continue
            others = {u: c for u, c in counts.items() if u != user}
            if step == 2:
                counts[user] = (counts.get(user, (0,))[0] + 1, ts)
                others = counts
            ranked = sorted(others.items(), key=lambda x: (-x[1][0], x[1][1], x[0]))
            lists[partition, offset, step] = [(u, c[0]) for u, c in ranked[:n]]
    return lists


def result(frame):
    rows = frame.collect()
    found = {(r.src_partition, r.src_offset, r.step): [tuple(u) for u in r.users] for r in rows}
    assert len(found) == len(rows)
    return found


def made_up(seed, n, users):
    """Records of a few made-up users over three days, with equal times and copies."""
    pick = random.Random(seed)
    start = dt.datetime(2026, 3, 1, 21)
    rows = [(i % 3, i, start + dt.timedelta(minutes=pick.randint(0, 3000) // 7 * 7), f"u{int(pick.paretovariate(0.7)) % users}") for i in range(n)]
    return rows + rows[:20]


@pytest.mark.parametrize("chunk", [1, 3, 16, 20_000])
def test_equals_the_replay_whatever_the_chunks(spark, chunk):
    rows = made_up(chunk, 400, 40)
    frame = spark.createDataFrame([*rows, (9, 9, rows[0][2], None)], COLUMNS)
    assert result(top_users_changelog(frame, n=4, chunk=chunk)) == replayed(rows, 4)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_equal_the_replay(spark, scale):
    events = read_shop_events(spark, data_dir(scale)).select("src_partition", "src_offset", "ts", "user_id")
    rows = [tuple(r) for r in events.where("user_id is not null and ts >= '2026-02-20' and ts < '2026-02-23'").collect()]
    assert result(top_users_changelog(spark.createDataFrame(rows, COLUMNS), chunk=50)) == replayed(rows, 10)


def test_flattened_entries_give_the_lists_back(spark):
    lists = top_users_changelog(spark.createDataFrame(made_up(1, 200, 30), COLUMNS), n=3, chunk=20)
    entries, back = sorted(flatten_lists(lists).collect(), key=lambda r: r.place), {}
    for r in entries:
        back.setdefault((r.src_partition, r.src_offset, r.step), []).append((r.user_id, r["count"]))
        assert r.place == len(back[r.src_partition, r.src_offset, r.step]) and r.ended - r.started == 86_400_000 and r.started % 86_400_000 == 0
    assert back == {k: users for k, users in result(lists).items() if users}
    assert flatten_lists(top_users_changelog(spark.createDataFrame([], COLUMNS))).count() == 0
