"""Sixteen hand-made events covering window edges, nulls, case, a sum past 32
bits, a rank tie and both trending memberships, with N = 2.  The rows are made
up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import aggregates as agg
from shoplens.operators import ranking, trending
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA

ROWS = [
    (1, "2024-01-01 00:00:00.000", "productView", "a", None, None),
    (2, "2024-01-01 00:00:04.999", "productView", "b", None, None),
    (3, "2024-01-01 00:00:05.000", "productView", "a", None, None),
    (4, "2024-01-01 00:00:09.000", "order", "a", "success", 100),
    (5, "2024-01-01 00:00:10.000", "order", "c", "failed", 50),
    (6, "2024-01-01 00:00:12.000", "productView", None, None, None),
    (7, "2024-01-01 01:00:00.000", "order", "c", "success", 2147483647),
    (8, "2024-01-01 01:10:00.000", "order", "c", "success", None),
    (9, "2024-01-01 01:20:00.000", "ProductView", "c", None, None),
    (10, "2024-01-01 02:00:00.000", "refund", "b", "success", 70),
    (11, "2024-01-01 02:10:00.000", "order", "b", "success", -30),
    (12, "2024-01-01 02:20:00.000", "click", "b", None, None),
    (13, "2024-01-01 02:30:00.000", "click", "b", None, None),
    (14, "2024-01-01 03:00:00.000", "order", "a", "SUCCESS", 999),
    (15, "2024-01-01 04:00:00.000", "click", "d", None, None),
    (16, "2024-01-02 00:00:00.000", "productView", "a", None, None),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(0, off, _ts(ts), name, user, "p1", "north", status, amount) for off, ts, name, user, status, amount in ROWS]
    df = spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA)
    # A redelivered copy of every record: results must not change.
    return df.unionByName(df)


def _hm(ts) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("%m-%d %H:%M:%S")


def _ms(text: str) -> int:
    return int(_ts(text).timestamp() * 1000)


def test_active_users(golden):
    got = {_hm(r.window_start): r.users for r in agg.distinct_users_per_window(golden).collect()}
    assert len(got) == 12 and got.pop("01-01 00:00:00") == 2 and set(got.values()) == {1}


def test_top_users(golden):
    got = [(_hm(r.period_start)[:5], r.user_id, r.events, r.rank) for r in ranking.top_users_per_period(golden, 2).collect()]
    assert sorted(got) == [("01-01", "b", 5, 1), ("01-01", "c", 4, 2), ("01-02", "a", 1, 1)]


def test_ever_top_users(golden):
    got = {(_hm(r.period_start)[:5], r.user_id): _hm(r.admitted_at) for r in ranking.ever_top_users(golden, 2).collect()}
    assert got == {
        ("01-01", "a"): "01-01 00:00:00",
        ("01-01", "b"): "01-01 00:00:04",
        ("01-01", "c"): "01-01 01:00:00",
        ("01-02", "a"): "01-02 00:00:00",
    }


def test_trending_slots_both_memberships(golden):
    ever = {r.slot_start_ms: r.max_user_events for r in trending.trending_time_slots(golden, 2).collect()}
    assert ever == {
        _ms("2024-01-01 00:00:00.000"): 3,
        _ms("2024-01-01 01:00:00.000"): 3,
        _ms("2024-01-01 02:00:00.000"): 4,
        _ms("2024-01-01 03:00:00.000"): 1,
        _ms("2024-01-02 00:00:00.000"): 1,
    }
    final = {r.slot_start_ms: r.max_user_events for r in trending.trending_time_slots(golden, 2, membership="final").collect()}
    assert final == {
        _ms("2024-01-01 00:00:00.000"): 1,
        _ms("2024-01-01 01:00:00.000"): 3,
        _ms("2024-01-01 02:00:00.000"): 4,
        _ms("2024-01-02 00:00:00.000"): 1,
    }


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], SHOP_EVENTS_SCHEMA)
    assert agg.product_views_per_window(empty).count() == 0
    assert agg.distinct_users_per_window(empty).count() == 0
    assert agg.gmv_total(empty).count() == 0
    assert trending.trending_time_slots(empty).count() == 0
    assert ranking.ever_top_users(empty.withColumn("ts", F.col("ts"))).count() == 0
