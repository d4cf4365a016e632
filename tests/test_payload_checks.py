"""Jobs on the raw topic stop at an invalid payload or quarantine it; erasure and corrections against plain models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from shoplens.operators import topic as tp
from shoplens.plans import topic
from shoplens.sources.tables import EVENT_COLUMNS, read_event_log, read_shop_events
from tests.conftest import data_dir


def test_labelling_stops_at_an_invalid_payload_by_default(spark, tiny_tables):
    with pytest.raises(PySparkException, match="invalid payload at shop-events"):
        tp.validate_events(read_event_log(spark, tiny_tables)).count()


def test_labelling_quarantines_when_asked(spark, tiny_tables, tmp_path):
    labels = tp.validate_events(read_event_log(spark, tiny_tables), f"{tmp_path}/bad")
    bad = spark.read.parquet(f"{tmp_path}/bad")
    position = ["topic", "partition", "offset"]
    assert sorted(bad.select(*position).collect()) == sorted(labels.where("not valid").select(*position).collect())
    assert sorted(bad.select(*position).collect()) == sorted(topic.quarantine_bad_payloads(spark, tiny_tables).select(*position).collect())


@pytest.mark.parametrize("job", [topic.user_visits, topic.erase_users_job, topic.metric_corrections_job])
def test_jobs_stop_unless_they_quarantine(spark, tiny_tables, job):
    with pytest.raises(PySparkException, match="invalid payload at"):
        job(spark, tiny_tables, quarantine=False)


@pytest.mark.parametrize("job", [topic.user_visits, topic.erase_users_job, topic.metric_corrections_job])
def test_jobs_decode_the_topic_once(spark, tiny_tables, job, monkeypatch):
    """Both the quarantine and the events come from one table of decoded records."""
    decoded, folders = [], []
    label, new_dir = tp.label_payloads, topic.new_run_dir
    monkeypatch.setattr(tp, "quarantined", None)  # would decode on its own
    monkeypatch.setattr(tp, "label_payloads", lambda records: decoded.append(1) or label(records))
    monkeypatch.setattr(topic, "new_run_dir", lambda *a: folders.append(new_dir(*a)) or folders[-1])
    assert job(spark, tiny_tables).count() > 0
    assert decoded == [1]
    bad = spark.read.parquet(next(f for f in folders if "/quarantine-" in f) + "/records")
    monkeypatch.undo()
    expected = topic.quarantine_bad_payloads(spark, tiny_tables)
    assert bad.columns == expected.columns and sorted(map(str, bad.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_equals_a_plain_loop(spark, scale):
    tables, until = data_dir(scale), {}
    log = read_event_log(spark, tables)
    for r in log.where("value is null and key is not null").collect():
        user = bytes(r.key).decode("utf-8", "replace")
        until[user] = max(until.get(user, dt.datetime.min), r.timestamp)
    history = read_shop_events(spark, tables).select(*EVENT_COLUMNS).distinct().collect()
    events = [("shop_events", *r) for r in history] + [("event_log", *r) for r in topic.decode_events(spark, tables).collect()]
    ts, user = 1 + EVENT_COLUMNS.index("ts"), 1 + EVENT_COLUMNS.index("user_id")
    expected = {e for e in events if e[user] is None or e[ts] > until.get(e[user], dt.datetime.min)}
    found = [tuple(r) for r in topic.erase_users_job(spark, tables).select("origin", *EVENT_COLUMNS).collect()]
    assert len(found) == len(expected) < len(events) and set(found) == expected


def test_corrections_turn_live_records_into_right_ones(spark, tiny_tables):
    """The right records come from the same topic with every late record kept."""
    def by_key(rows):
        return {(r.topic, r.key): bytes(r.value) for r in rows.collect()}

    live = by_key(topic.all_metrics_job(spark, tiny_tables))
    right = by_key(topic.metric_records(topic.decode_events(spark, tiny_tables), late=True))
    wrong = topic.metric_corrections_job(spark, tiny_tables).collect()
    assert wrong
    for r in wrong:
        assert live.get((r.topic, r.key)) == (r.live_value and bytes(r.live_value))
        live.pop((r.topic, r.key), None)
        if r.right_value is not None:
            live[r.topic, r.key] = bytes(r.right_value)
    assert live == right
