"""Raw-topic jobs against a brute-force replay written in plain Python.

The replay decodes every payload with Python's ``json`` module under the
strict binding rules, computes each partition's stream time record by record
in offset order, drops late records, and then states each metric with the
reference statements over the kept records.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from shoplens.operators import topic as tp
from shoplens.plans import reference_sql, topic
from shoplens.sources.tables import read_event_log
from tests.compare import assert_same_rows, duckdb_over, duckdb_rows, spark_rows
from tests.conftest import data_dir

FIELDS = ("event_name", "user_id", "product_id", "location", "order_status", "amount")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Invalid(Exception):
    pass


class WrittenNumber(str):
    """A JSON number with a fraction or exponent, kept as written."""


def _reject_constant(name):
    raise Invalid(f"constant {name}")


def strict_decode(raw: bytes | None) -> dict:
    """Bind one payload to the six event fields or raise :class:`Invalid`."""
    if raw is None or raw is pd.NA or (isinstance(raw, float) and raw != raw):
        raise Invalid("null")
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError as e:
        raise Invalid("utf-8") from e
    try:
        obj = json.loads(text.strip(" \t\r\n"), parse_constant=_reject_constant, parse_float=WrittenNumber)
    except (ValueError, Invalid) as e:
        raise Invalid("json") from e
    if not isinstance(obj, dict):
        raise Invalid("not object")
    if set(obj) - set(FIELDS):
        raise Invalid("unknown field")
    out = {}
    for name in FIELDS[:-1]:
        v = obj.get(name)
        if isinstance(v, (dict, list)):
            raise Invalid("type")
        if isinstance(v, bool):
            v = "true" if v else "false"
        elif isinstance(v, (int, WrittenNumber)):
            v = str(v)
        out[name] = v
    a = obj.get("amount")
    if isinstance(a, (bool, dict, list)):
        raise Invalid("type")
    if isinstance(a, WrittenNumber):
        a = int(Decimal(a))
    elif isinstance(a, str):
        t = a.strip(" \t\r\n")
        if t in ("", "null"):
            a = None
        elif re.fullmatch(r"-?[0-9]+", t):
            a = int(t)
        else:
            raise Invalid("type")
    if a is not None and not INT_MIN <= a <= INT_MAX:
        raise Invalid("range")
    out["amount"] = a
    return out


def replay_events(tables_dir: str) -> pd.DataFrame:
    """Typed events of the valid records, decoded in Python."""
    con = duckdb_over(tables_dir)
    records = con.execute(
        'SELECT DISTINCT partition, "offset", "timestamp", value FROM event_log'
    ).df()
    rows = []
    for part, off, ts, value in records.itertuples(index=False, name=None):
        try:
            fields = strict_decode(value)
        except Invalid:
            continue
        rows.append({"src_partition": part, "src_offset": off, "ts": ts, **fields})
    df = pd.DataFrame(rows, columns=["src_partition", "src_offset", "ts", *FIELDS])
    df["amount"] = df["amount"].astype("Int32")
    df["src_partition"] = df["src_partition"].astype("int32")
    return df


def kept_records(events: pd.DataFrame, window_us: int, grace_us: int) -> pd.DataFrame:
    """Records the window still accepts, with stream time replayed per partition in offset order."""
    keep = []
    for _, part in events.sort_values(["src_partition", "src_offset"]).groupby("src_partition"):
        stream_time = None
        for row in part.itertuples(index=False):
            us = int(pd.Timestamp(row.ts).value // 1000)
            stream_time = us if stream_time is None else max(stream_time, us)
            end = us - us % window_us + window_us
            if end > stream_time - grace_us:
                keep.append(row)
    return pd.DataFrame(keep, columns=events.columns)


def _as_shop_events(df: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("shop_events_df", df)
    con.execute("CREATE VIEW shop_events AS SELECT * FROM shop_events_df")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic_case(request):
    tables = data_dir(request.param)
    return tables, replay_events(tables)


def test_decode_matches_strict_reader(spark, topic_case):
    tables, events = topic_case
    expected = duckdb_rows(_as_shop_events(events), "SELECT * FROM shop_events")
    assert_same_rows(spark_rows(topic.decode_events(spark, tables)), expected, "decode_events")


def test_valid_plus_quarantined_is_every_record(spark, topic_case):
    tables, events = topic_case
    labels = topic.validate_events(spark, tables)
    quarantine = topic.quarantine_bad_payloads(spark, tables)
    total = duckdb_over(tables).execute('SELECT count(*) FROM (SELECT DISTINCT topic, partition, "offset" FROM event_log)').fetchall()[0][0]
    assert labels.count() == total
    assert labels.where("valid").count() == len(events)
    assert quarantine.count() == total - len(events)
    assert labels.where("valid = (reason IS NULL)").count() == total


def _metric_con(events, window_us, grace_us, where):
    sub = events.query(where) if where else events
    return _as_shop_events(kept_records(sub, window_us, grace_us))


def test_gmv_job(spark, topic_case):
    tables, events = topic_case
    q = events[(events.event_name == "order") & (events.order_status == "success") & events.amount.notna()]
    expected = [("order", str(int(q.amount.astype("int64").sum())))] if len(q) else []
    assert [tuple(r) for r in topic.gmv_job(spark, tables).collect()] == expected


def test_all_metrics_job_is_the_union_of_the_four(spark, topic_case):
    tables, _ = topic_case
    union = topic.all_metrics_job(spark, tables)
    parts = {
        "test-output-1": topic.product_views_job(spark, tables),
        "test-output-2": topic.active_users_job(spark, tables),
        "test-output-3": topic.gmv_job(spark, tables),
        "test-output-4": topic.trending_slots_job(spark, tables),
    }
    for name, job in parts.items():
        got = sorted((r.key, bytes(r.value)) for r in union.where(union.topic == name).collect())
        want = sorted(
            (r.key, bytes(r.value) if isinstance(r.value, (bytes, bytearray)) else r.value.encode())
            for r in job.collect()
        )
        assert got == want, name


def test_backlog_is_decoded_records_from_resume_offsets(spark, topic_case):
    tables, events = topic_case
    starts = duckdb_over(tables).execute(reference_sql.reference_sql("resume_start_offsets")).df()
    start = dict(zip(starts.partition, starts.start_offset))
    expected = events[[o >= start[p] for p, o in zip(events.src_partition, events.src_offset)]]
    got = topic.resume_backlog_events(spark, tables)
    assert got.count() == len(expected)
    assert sorted(r[0] for r in got.select("src_offset").collect()) == sorted(expected.src_offset)


def test_longer_topics_are_dealt_to_more_tasks(spark, tiny_tables, monkeypatch):
    log = read_event_log(spark, tiny_tables)
    monkeypatch.setattr(tp, "RECORDS_PER_TASK", 100)
    assert tp.event_source(log).rdd.getNumPartitions() == -(-log.count() // 100)


def test_compaction_sorts_no_payloads_to_find_the_latest(spark, tiny_tables, capsys):
    tp.compact_event_log(read_event_log(spark, tiny_tables)).explain()
    assert "partial_max_by" not in capsys.readouterr().out
