"""Laws that tie the jobs together, and error bounds of the estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import aggregates as agg
from shoplens.operators import approx, ranking
from shoplens.operators import topic as tp
from shoplens.plans import history
from shoplens.sources.tables import read_shop_events


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flattened_lists_are_the_top_users(spark, small_tables):
    lists = history.top_user_lists(spark, small_tables)
    top = history.top_users_per_period(spark, small_tables).select("period_start", "user_id", "events", "rank")
    assert _rows(ranking.flatten_top_users(lists)) == _rows(top)
    assert lists.where(F.size("users") > 10).count() == 0


def test_top_n_of_zero_gives_nothing(spark, tiny_tables):
    assert ranking.top_users_per_period(read_shop_events(spark, tiny_tables), 0).count() == 0


def test_encoding_then_decoding_gives_the_fields_back(spark, small_tables):
    encoded = history.encode_events(spark, small_tables)
    as_topic = encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("json", "UTF-8").alias("value"),
        F.lit("shop-events").alias("topic"),
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        F.lit("2026-01-01 00:00:00").cast("timestamp").alias("timestamp"),
    )
    decoded = tp.decode_events(as_topic).drop("ts")
    original = read_shop_events(spark, small_tables).drop("ts").distinct()
    assert _rows(decoded) == _rows(original)


def test_encoded_json_is_compact_with_all_keys(spark, tiny_tables):
    row = history.encode_events(spark, tiny_tables).first()
    assert row.json.startswith('{"event_name":') and ", " not in row.json.replace('", "', "")
    assert '"amount":' in row.json and row.json.index('"user_id"') < row.json.index('"amount"')


def test_event_name_counts_cover_every_record(spark, small_tables):
    events = read_shop_events(spark, small_tables)
    counts = agg.event_counts_by_name(events)
    assert counts.agg(F.sum("records")).first()[0] == events.select("src_partition", "src_offset").distinct().count()


def _within(estimates, exact, key, rel_most, share, rel_all):
    joined = estimates.join(exact, on=key, how="full").collect()
    assert all(r.estimated_users is not None and r.users is not None for r in joined), "window sets differ"
    errors = [abs(r.estimated_users - r.users) / r.users for r in joined]
    assert sum(e <= rel_most for e in errors) >= share * len(errors)
    assert max(errors) <= rel_all


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_user_estimates_are_within_bounds(spark, scale):
    from tests.conftest import data_dir

    events = read_shop_events(spark, data_dir(scale))
    hourly_exact = agg.distinct_users_per_window(events, "1 hour").select("window_start", "users")
    _within(approx.distinct_users_estimate(events, "1 hour", "window_start", 14), hourly_exact, "window_start", 0.05, 0.99, 0.15)
    daily_exact = agg.daily_active_users(events)
    _within(approx.daily_users_from_hourly_sketches(events, 16), daily_exact, "period_start", 0.02, 0.99, 0.06)


def test_top_user_estimates_are_within_bounds(spark, small_tables):
    events = read_shop_events(spark, small_tables)
    exact = {(r.period_start, r.user_id): r.events for r in agg.period_user_counts(events).collect()}
    totals = {r.period_start: r.n for r in agg.period_user_counts(events).groupBy("period_start").agg(F.sum("events").alias("n")).collect()}
    tenth = {r.period_start: r.events for r in ranking.top_users_per_period(events, 10).where("rank = 10").collect()}
    reported = approx.top_users_estimate(events, 10).collect()
    by_day = {}
    for r in reported:
        true = exact[(r.period_start, r.user_id)]
        slack = 0.001 * totals[r.period_start]
        assert true <= r.estimated_events <= true + slack
        assert true >= tenth.get(r.period_start, 0) - slack
        by_day.setdefault(r.period_start, set()).add(r.user_id)
    for (day, user), n in exact.items():
        if day in tenth and n > tenth[day] + 0.001 * totals[day]:
            assert user in by_day[day]
    assert all(len(users) <= 10 for users in by_day.values())


def test_user_window_records_flatten_to_slot_counts(spark, small_tables):
    records = history.user_window_records(spark, small_tables).select("record.*")
    counts = history.user_slot_counts(spark, small_tables)
    flat = records.select(
        F.timestamp_millis("started").alias("slot_start"), "user_id", F.col("count").alias("events")
    )
    assert _rows(flat) == _rows(counts)
    assert records.where(F.col("ended") - F.col("started") != 3_600_000).count() == 0
