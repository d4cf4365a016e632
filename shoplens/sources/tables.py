"""Fixed-schema readers for the shop-event tables.

Three tables describe the shop's event stream:

* ``event_log``        -- the raw topic as landed: the record envelope a topic
  reader sees (key, value, topic, partition, offset, timestamp).
* ``shop_events``      -- the typed event history written by an earlier ingest.
* ``consumer_offsets`` -- offset commits of the topic's readers.

Schemas are declared, never inferred, so a malformed file fails loudly instead
of silently changing column types.  Every reader takes the folder that holds
the tables; nothing here names a particular data location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Envelope columns in the order a topic reader delivers them.
ENVELOPE_ORDER = ["key", "value", "topic", "partition", "offset", "timestamp"]

PAYLOAD_FIELDS = ("event_name", "user_id", "product_id", "location", "order_status", "amount")

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

SHOP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        *PAYLOAD_SCHEMA.fields,
    ]
)

EVENT_COLUMNS = [f.name for f in SHOP_EVENTS_SCHEMA.fields]

CONSUMER_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

SCHEMAS = {
    "event_log": EVENT_LOG_SCHEMA,
    "shop_events": SHOP_EVENTS_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
}

# Columns that identify one record; rows equal in them are redelivered copies.
EVENT_LOG_RECORD_KEY = ["topic", "partition", "offset"]
SHOP_EVENTS_RECORD_KEY = ["src_partition", "src_offset"]

# Record order of the typed history: event time, then position in the topic.
RECORD_ORDER = ["ts", "src_partition", "src_offset"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (a parquet file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the three shop tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def read_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_events")


def read_consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")
