"""Random small event sets (made up for the test) against record-at-a-time models.

The running top-N model replays records one by one in record order, keeps
each user's count, re-ranks after every record (more events first, then who
reached the count first) and admits whoever is in the top N.  The set-based
``ever_top_users`` must admit the same users at the same moments, on either
the plain or the staged path.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import aggregates as agg
from shoplens.operators import ranking
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA

BASE = dt.datetime(2024, 3, 1, 22, 0, tzinfo=dt.timezone.utc)
NAMES = ["productView", "ProductView", "order", " order", "click", None]
USERS = ["u1", "u2", "u3", "U1", "", None]

event = st.tuples(
    st.integers(0, 2),                 # topic partition
    st.integers(0, 4 * 3600 * 1000),   # milliseconds after BASE (crosses midnight)
    st.sampled_from(NAMES),
    st.sampled_from(USERS),
    st.sampled_from(["success", "SUCCESS", None]),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.booleans(),                     # delivered twice
)


def _frame(spark, events):
    rows, offsets = [], Counter()
    for part, ms, name, user, status, amount, twice in events:
        offsets[part] += 1
        row = (part, offsets[part], BASE + dt.timedelta(milliseconds=ms), name, user, "p", "loc", status, amount)
        rows += [row, row] if twice else [row]
    return spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA), {r[:2]: r for r in rows}


def _day(ts):
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def running_top_model(records, n):
    """Admissions (day, user) -> time, replaying records one at a time."""
    admitted, counts, reached = {}, Counter(), {}
    for part, off, ts, _, user, *_ in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        if user is None:
            continue
        day = _day(ts)
        counts[(day, user)] += 1
        reached[(day, user)] = (ts, part, off)
        ranked = sorted((u for d, u in counts if d == day), key=lambda u: (-counts[(day, u)], reached[(day, u)], u))
        for u in ranked[:n]:
            admitted.setdefault((day, u), ts)
    return admitted


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=0, max_size=40), n=st.integers(1, 3))
def test_ever_top_users_matches_running_model(spark, events, n):
    df, records = _frame(spark, events)
    got = {
        (_day(r.period_start.astimezone(dt.timezone.utc)), r.user_id): r.admitted_at.astimezone(dt.timezone.utc)
        for r in ranking.ever_top_users(df, n).collect()
    }
    assert got == running_top_model(records.values(), n)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=0, max_size=40))
def test_counts_and_totals_match_brute_force(spark, events):
    df, records = _frame(spark, events)
    recs = list(records.values())
    views = Counter()
    for r in recs:
        if r[3] == "productView":
            ts = r[2]
            views[ts.replace(microsecond=0, second=ts.second - ts.second % 5)] += 1
    got = {r.window_start.astimezone(dt.timezone.utc): r.views for r in agg.product_views_per_window(df).collect()}
    assert got == dict(views)
    orders = [r[8] for r in recs if r[3] == "order" and r[7] == "success" and r[8] is not None]
    assert [tuple(r) for r in agg.gmv_total(df).collect()] == ([("order", sum(orders))] if orders else [])
    users = {}
    for r in recs:
        if r[4] is not None:
            ts = r[2]
            users.setdefault(ts.replace(microsecond=0, second=ts.second - ts.second % 10), set()).add(r[4])
    got_users = {r.window_start.astimezone(dt.timezone.utc): r.users for r in agg.distinct_users_per_window(df).collect()}
    assert got_users == {k: len(v) for k, v in users.items()}
