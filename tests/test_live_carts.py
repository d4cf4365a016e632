"""The live tables of carts and prices against a record-by-record model, in any order of arrival and across restarts."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.plans import topic as topic_plans
from shoplens.sources.tables import EVENT_COLUMNS, read_shop_events
from shoplens.streaming.carts import cart_price_drops_job, open_carts_job, regional_prices_job, run_open_carts
from tests.conftest import data_dir


def in_order(spark, tables):
    """Every record of the history and the topic, in record order."""
    past = read_shop_events(spark, tables).select(*EVENT_COLUMNS).distinct().withColumn("origin", F.lit(0))
    live = topic_plans.decode_events(spark, tables).withColumn("origin", F.lit(1))
    return sorted(past.unionByName(live).collect(), key=lambda r: (r.ts, r.origin, r.src_partition, r.src_offset))


def replayed(spark, tables):
    """Carts, price drops and regional prices after applying every record in order to dictionaries."""
    carts, drops, regional = {}, {}, {}
    for r in in_order(spark, tables):
        if r.product_id is None:
            continue
        key = r.user_id, r.product_id
        if r.event_name == "productView" and r.amount is not None:
            for (user, product), (added_at, amount) in carts.items():
                if product == r.product_id:
                    drops.pop((user, product), None)
                    if amount is not None and r.amount < amount:
                        drops[user, product] = (added_at, amount, r.amount, r.ts)
            if r.location and r.location.strip(" "):
                regional.setdefault(r.product_id, {})[unicodedata.normalize("NFC", r.location)] = r.amount
        elif r.user_id is not None and r.event_name == "addToCart":
            carts[key] = (r.ts, r.amount)
            drops.pop(key, None)
        elif r.user_id is not None and (r.event_name == "removeFromCart" or (r.event_name == "order" and r.order_status == "success")):
            carts.pop(key, None)
            drops.pop(key, None)
    ranges = {(p, len(at), min(at.values()), max(at.values())) for p, at in regional.items()}
    return {(*k, *v) for k, v in carts.items()}, {(*k, *v) for k, v in drops.items()}, ranges


def as_set(carts):
    rows = [tuple(r) for r in carts.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_replay(spark, scale):
    carts, drops, ranges = replayed(spark, data_dir(scale))
    assert carts and drops and ranges
    assert as_set(open_carts_job(spark, data_dir(scale))) == carts
    assert as_set(cart_price_drops_job(spark, data_dir(scale))) == drops
    assert as_set(regional_prices_job(spark, data_dir(scale))) == ranges


def test_shuffled_arrival_over_several_batches_and_a_restart(spark, tiny_tables, tmp_path):
    source, root = str(tmp_path / "tables"), str(tmp_path / "job")
    parts = {}
    for name in ("shop_events", "event_log"):
        rows = spark.read.parquet(f"{tiny_tables}/{name}.parquet").withColumn("part", F.expr("cast(rand(4) * 4 as int)"))
        parts[name] = rows.cache()
    for stop in (2, 4):
        for name, rows in parts.items():
            some = rows.where((F.col("part") >= stop - 2) & (F.col("part") < stop)).drop("part")
            some.repartition(3, F.rand(stop)).write.mode("append").parquet(f"{source}/{name}.parquet")
        found = run_open_carts(spark, source, root, quarantine=True, max_files_per_trigger=1)
    assert as_set(found) == replayed(spark, tiny_tables)[0]
    assert spark.read.parquet(f"{root}/events").where("valid = 'true'").count() > 0  # decoded once, for all tables
    bad = spark.read.parquet(f"{root}/quarantine").select("topic", "partition", "offset").distinct().count()
    assert bad == topic_plans.quarantine_bad_payloads(spark, tiny_tables).count() > 0


def test_an_invalid_payload_stops_the_job_by_default(spark, tiny_tables, tmp_path):
    with pytest.raises(StreamingQueryException, match="invalid payload at"):
        run_open_carts(spark, tiny_tables, str(tmp_path))


def test_tables_without_records_give_no_carts(spark, tiny_tables, tmp_path):
    for name in ("shop_events", "event_log"):
        spark.read.parquet(f"{tiny_tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert open_carts_job(spark, str(tmp_path)).count() == 0
