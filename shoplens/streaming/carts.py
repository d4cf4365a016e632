"""Live tables of the products in users' carts and of the products' current prices.

The landed history and the raw topic feed one stream each, and both go through
the same aggregation: per key, the latest record that says something about it.
"Latest" is by event time, so records may arrive in any order, late or twice.
Spark keeps one record per key in its state store.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.operators.events import PRODUCT_VIEW, successful_orders_predicate
from shoplens.session import new_run_dir
from shoplens.sources.tables import EVENT_COLUMNS
from shoplens.streaming.jobs import landed_events, run_landing
from shoplens.streaming.live_tables import current, finish, keep_current
from shoplens.streaming.sources import read_table_stream

ADD, REMOVE = "addToCart", "removeFromCart"
CART_KEY = ["user_id", "product_id"]
_PLACE = "ts: timestamp, origin: int, src_partition: int, src_offset: long"
_CARTS = f"user_id string, product_id string, latest struct<{_PLACE}, added: boolean, amount: int>"
_PRICE = f"latest struct<{_PLACE}, amount: int>"


def events_of_both(history: DataFrame, live: DataFrame) -> DataFrame:
    """Records of the landed history and typed ones of the topic; ``origin`` 0 comes first at equal times."""
    past = history.select(*EVENT_COLUMNS, F.lit(0).alias("origin"))
    return past.unionByName(live.withColumn("origin", F.lit(1)))


def latest_record(*values: Column) -> Column:
    """The latest of a group's records, with its place in the record order before ``values``."""
    return F.max(F.struct("ts", "origin", "src_partition", "src_offset", *values)).alias("latest")


def cart_changes(events: DataFrame) -> DataFrame:
    """Per user and product, the latest record that puts it into the cart or takes it out."""
    added = F.col("event_name") == ADD
    moves = events.where(added | (F.col("event_name") == REMOVE) | successful_orders_predicate())
    moves = moves.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return moves.groupBy(*CART_KEY).agg(latest_record(added.alias("added"), F.col("amount")))


def open_carts(latest: DataFrame) -> DataFrame:
    """Products that lie in a cart: those whose latest record put them there."""
    return latest.where("latest.added").select(*CART_KEY, F.col("latest.ts").alias("added_at"), "latest.amount")


def price_changes(events: DataFrame, *key: str) -> DataFrame:
    """Per ``key`` (a product, or a product and a place), the latest record that shows a price."""
    seen = events.where((F.col("event_name") == PRODUCT_VIEW) & F.col("amount").isNotNull()).dropna(subset=list(key))
    return seen.groupBy(*key).agg(latest_record(F.col("amount")))


def price_drops(carts: DataFrame, prices: DataFrame) -> DataFrame:
    """Cart rows whose product was seen later at a lower price than it had when it was put there."""
    lower = carts.where("latest.added").join(prices.withColumnRenamed("latest", "price"), "product_id")
    place = "struct({0}.ts, {0}.origin, {0}.src_partition, {0}.src_offset)"
    lower = lower.where(f"price.amount < latest.amount and {place.format('price')} > {place.format('latest')}")
    return lower.select(
        *CART_KEY, F.col("latest.ts").alias("added_at"), F.col("latest.amount").alias("cart_amount"),
        F.col("price.amount").alias("price"), F.col("price.ts").alias("price_at"),
    )


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text with every letter and its marks as one character where there is one."""
    return text.str.normalize("NFC")


def with_composed_location(events: DataFrame) -> DataFrame:
    """Records with a ``location`` that isn't blank; its two Unicode forms become one."""
    return events.where("trim(location) <> ''").withColumn("location", _composed("location"))


def regional_prices(prices: DataFrame) -> DataFrame:
    """Per product, in how many places it has a price now, and the lowest and highest of them."""
    amount = F.col("latest.amount")
    return prices.groupBy("product_id").agg(
        F.count("*").alias("locations"), F.min(amount).alias("lowest_price"), F.max(amount).alias("highest_price")
    )


def run_live_tables(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    tables: dict[str, Callable[[DataFrame], DataFrame]],
    quarantine: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the live ``tables`` under ``root`` up to date with the history and topic in ``tables_dir``.

    The topic is decoded once, into a table under ``root``.  Each entry makes a
    streaming aggregation of both tables' records and has a folder and
    checkpoint of its own.  Running it again with the same ``root`` goes on
    where it stopped.  An invalid payload stops the job, or with ``quarantine``
    goes to ``root/quarantine``.
    """
    run_landing(read_table_stream(spark, tables_dir, "event_log", max_files_per_trigger), root, quarantine)
    history = read_table_stream(spark, tables_dir, "shop_events", max_files_per_trigger)
    events = events_of_both(history, landed_events(spark, root, max_files_per_trigger))
    finish(*[keep_current(changes(events), f"{root}/{name}") for name, changes in tables.items()])


def run_open_carts(spark: SparkSession, tables_dir: str, root: str, **options) -> DataFrame:
    """The cart table under ``root``, brought up to date; see :func:`run_live_tables` for ``options``."""
    run_live_tables(spark, tables_dir, root, {"carts": cart_changes}, **options)
    return open_carts(current(spark, f"{root}/carts", CART_KEY, _CARTS))


def run_price_drops(spark: SparkSession, tables_dir: str, root: str, **options) -> DataFrame:
    """The products in carts that have become cheaper, from two live tables under ``root``."""
    run_live_tables(spark, tables_dir, root, {"carts": cart_changes, "prices": lambda e: price_changes(e, "product_id")}, **options)
    prices = current(spark, f"{root}/prices", ["product_id"], f"product_id string, {_PRICE}")
    return price_drops(current(spark, f"{root}/carts", CART_KEY, _CARTS), prices)


def run_regional_prices(spark: SparkSession, tables_dir: str, root: str, **options) -> DataFrame:
    """The range of every product's current prices over all places, from a live table under ``root``."""
    key = ["product_id", "location"]
    run_live_tables(spark, tables_dir, root, {"prices": lambda e: price_changes(with_composed_location(e), *key)}, **options)
    return regional_prices(current(spark, f"{root}/prices", key, f"product_id string, location string, {_PRICE}"))


def open_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products in users' carts after the history and the whole topic."""
    return run_open_carts(spark, tables_dir, new_run_dir(spark, "open-carts"), quarantine=True)


def cart_price_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products in users' carts that are cheaper now than when they were put there."""
    return run_price_drops(spark, tables_dir, new_run_dir(spark, "cart-price-drops"), quarantine=True)


def regional_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's lowest and highest current price over all delivery places."""
    return run_regional_prices(spark, tables_dir, new_run_dir(spark, "regional-prices"), quarantine=True)
