"""Record-level operators on the typed event frame.

The typed event frame has the columns of ``shop_events``:
``src_partition, src_offset, ts`` (position and event time from the topic's
record envelope) and the six payload fields.  Rows that share
``(src_partition, src_offset)`` are redelivered copies of one record and are
equal in every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import EVENT_COLUMNS, SHOP_EVENTS_RECORD_KEY

# Event names and the order status the metrics match exactly (case and spaces matter).
PRODUCT_VIEW = "productView"
ORDER = "order"
SUCCESS = "success"


def distinct_records(df: DataFrame, key: Sequence[str] = tuple(SHOP_EVENTS_RECORD_KEY)) -> DataFrame:
    """One row per record: drops redelivered copies sharing ``key``.

    Copies are equal in every column, so dropping rows equal in every
    selected column removes exactly the copies (``key`` must be among the
    columns).  That plans as a hash aggregation with map-side combining even
    for string columns, where keeping "the first row per key" would need a
    sort-based aggregation.  Copies that meet in one task collapse before the
    shuffle, and any filter or projection may run first, so callers narrow
    the frame before this step.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns {missing} are not in the frame")
    return df.distinct()


def filter_product_views(df: DataFrame, name: str = PRODUCT_VIEW) -> DataFrame:
    """Keep events whose name equals ``name`` exactly (case and spaces matter)."""
    return df.where(F.col("event_name") == F.lit(name))


def successful_orders_predicate(name: str = ORDER, status: str = SUCCESS) -> Column:
    return (F.col("event_name") == F.lit(name)) & (F.col("order_status") == F.lit(status))


def filter_successful_orders(df: DataFrame, name: str = ORDER, status: str = SUCCESS) -> DataFrame:
    """Keep orders whose status is exactly ``success``; nulls never match."""
    return df.where(successful_orders_predicate(name, status))


def drop_null_records(df: DataFrame, subset: Sequence[str] = ("user_id",)) -> DataFrame:
    """Drop rows with a null in ``subset``.  Empty and blank strings are kept."""
    return df.dropna(subset=list(subset))


def rekey_events(df: DataFrame) -> DataFrame:
    """Key each record by its event name and by its user, values unchanged."""
    return df.select(
        "src_partition",
        "src_offset",
        F.col("event_name").alias("name_key"),
        F.col("user_id").alias("user_key"),
    )


def project_key_value(df: DataFrame, key: Column, value: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Map each row to a ``(key, value)`` pair, keeping ``keep`` columns."""
    return df.select(*keep, key.alias("key"), value.alias("value"))


def order_amounts(df: DataFrame) -> DataFrame:
    """Each successful order as the pair ``(event name, amount)``."""
    return project_key_value(
        filter_successful_orders(df), F.col("event_name"), F.col("amount"), keep=SHOP_EVENTS_RECORD_KEY
    )


def canonical(df: DataFrame) -> DataFrame:
    """Select the typed event columns in their canonical order."""
    return df.select(*EVENT_COLUMNS)
