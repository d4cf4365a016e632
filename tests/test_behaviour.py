"""Visits, next views, retention and values counted twice on small hand-made rows with hand-computed results.

All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from shoplens.operators import behaviour
from shoplens.operators.topic import value_counted_twice
from shoplens.sources.tables import CONSUMER_OFFSETS_SCHEMA, EVENT_LOG_SCHEMA, SHOP_EVENTS_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)  # a Monday


def events(spark, rows):
    """Rows of (minutes after START, user, event name, product, status, amount)."""
    return spark.createDataFrame(
        [(0, i, START + dt.timedelta(minutes=m), name, user, product, None, status, amount)
         for i, (m, user, name, product, status, amount) in enumerate(rows)],
        SHOP_EVENTS_SCHEMA,
    )


def minutes(ts) -> float:
    return (ts.astimezone(dt.timezone.utc) - START).total_seconds() / 60


def test_visits_end_after_half_an_hour_of_silence(spark):
    rows = [
        (1430, "a", "productView", "p", None, 5), (1460, "a", "order", "p", "success", 2**31 - 1), (1461, "a", "order", "p", "success", 7),
        (1491.01, "a", "order", "p", "failed", 9), (0, "", "login", None, None, None), (0, None, "login", None, None, None),
    ]
    got = {(r.user_id, minutes(r.visit_start)): r for r in behaviour.user_visits(events(spark, rows)).collect()}
    assert set(got) == {("a", 1430), ("a", 1491.01), ("", 0)}
    first = got["a", 1430]
    assert (minutes(first.visit_end), first.records, first.product_views, first.orders, first.order_value) == (1461, 3, 1, 2, 2**31 + 6)
    assert got["a", 1491.01].order_value == 0


def test_visits_equal_a_record_by_record_model(spark):
    pick = random.Random(5)
    rows = [(pick.randint(0, 3000), pick.choice("abc"), "login", None, None, None) for _ in range(200)]
    expected = []
    for user in "abc":
        times = sorted(m for m, u, *_ in rows if u == user)
        for i, m in enumerate(times):
            if i == 0 or m - times[i - 1] > 30:
                expected.append([user, m, m, 0])
            expected[-1][2:] = [m, expected[-1][3] + 1]
    got = [[r.user_id, minutes(r.visit_start), minutes(r.visit_end), r.records] for r in behaviour.user_visits(events(spark, rows)).collect()]
    assert sorted(got) == sorted(expected)


def test_copies_count_once_in_visits(spark):
    once = events(spark, [(0, "a", "order", "p", "success", 5), (0, "a", "order", "p", "success", 5), (31, "a", "login", None, None, None)])
    got = behaviour.user_visits(once.union(once), copies=True)
    assert sorted(got.collect()) == sorted(behaviour.user_visits(once).collect())
    assert sorted((r.records, r.order_value) for r in got.collect()) == [(1, 0), (2, 10)]
    plan = behaviour.user_visits(once.union(once), copies=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == plan.count("Exchange ") == 2  # the records, then their sums


def test_next_views_count_users_once(spark):
    seen = [("a", 0, "p"), ("a", 0.1, "q"), ("a", 0.2, "p"), ("a", 20, "q"), ("a", 50.1, "r"), ("b", 3, "p"), ("b", 3, "r"), ("b", 4, "r"), ("c", 1, "p"), ("c", 9, "r")]
    rows = [(m, user, "productView", product, None, None) for user, m, product in seen] + [(0.05, "a", "search", "x", None, None)]
    got = {(r.product_id, r.next_product_id): (r.users, r.rank) for r in behaviour.next_product_views(events(spark, rows)).collect()}
    assert got == {("p", "r"): (2, 1), ("p", "q"): (1, 2), ("q", "p"): (1, 1)}
    assert behaviour.next_product_views(events(spark, rows), n=1).count() == 2


def test_retention_by_week(spark):
    week = 7 * 24 * 60
    rows = [(m, user, "login", None, None, None) for user, m in [("a", 0), ("a", week - 1), ("a", 2 * week), ("b", 5), ("c", week), ("", -1), (None, 0)]]
    got = {(minutes(r.cohort_week) / week, minutes(r.active_week) / week): (r.cohort_users, r.active_users) for r in behaviour.weekly_retention(events(spark, rows)).collect()}
    assert got == {(-1, -1): (1, 1), (0, 0): (2, 2), (0, 2): (2, 1), (1, 1): (1, 1)}


def test_value_counted_again_after_rewinds(spark):
    def order(amount):
        return json.dumps({"event_name": "order", "order_status": "success", "amount": amount}).encode()

    values = [order(1), order(10), b"broken", order(100), order(1000), order(None), order(10_000), order(100_000)]
    log = [(None, v, "t", p, 100 + i, START) for p in (0, 1, 2) for i, v in enumerate(values)]
    # Partition 0 is read up to 106, again from 101 up to 104, and again from 102 up to 107; partition 1 is never rewound.
    commits = [(0, 106), (0, 101), (0, 104), (0, 102), (0, 107), (1, 103), (1, 108)]
    offsets = [("g", "t", p, o, START + dt.timedelta(seconds=i), None) for i, (p, o) in enumerate(commits)]
    offsets += [offsets[1], ("other", "t", 2, 101, START, None)]
    got = value_counted_twice(
        spark.createDataFrame(offsets, CONSUMER_OFFSETS_SCHEMA), spark.createDataFrame(log + log[:3], EVENT_LOG_SCHEMA), "g"
    )
    # Reads by offset: 101 twice, 102 and 103 three times, 104 and 105 twice, 106 once.
    assert {tuple(r) for r in got.collect()} == {("t", 0, 2, 5, 10 + 2 * 100 + 1000), ("t", 1, 0, 0, 0)}
