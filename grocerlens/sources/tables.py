"""Table names, declared schemas and readers for the order data.

Tables are Parquet datasets named ``<name>.parquet`` under one folder.  Readers
stay lazy, so Catalyst prunes columns and pushes filters into the scan of
whatever a report touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS = "grocery_orders"
FEED = "order_feed"
CORRECTIONS = "order_corrections"
ITEMS = "order_items"
CITY_DIRECTORY = "city_regions"

#: The eleven order fields, in the order an inbound CSV line carries them.
BASE_COLUMNS = [
    "order_id",
    "customer_name",
    "category",
    "sub_category",
    "city",
    "order_date",
    "region",
    "sales",
    "discount",
    "profit",
    "state",
]

ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("sales", T.DecimalType(10, 2)),
        T.StructField("discount", T.DecimalType(5, 4)),
        T.StructField("profit", T.DecimalType(10, 2)),
        T.StructField("state", T.StringType()),
    ]
)

LOADED_ORDERS = T.StructType(ORDER_FIELDS.fields + [T.StructField("ingested_at", T.TimestampType())])

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

CHANGE_EVENTS = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("order_id", T.StringType(), False),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType(), False),
    ]
    + ORDER_FIELDS.fields[1:]
)

#: Declared text limits of the order table, in characters: (column, limit).
TEXT_LIMITS = [
    ("order_id", 10),
    ("customer_name", 50),
    ("category", 50),
    ("sub_category", 100),
    ("city", 50),
    ("region", 20),
    ("state", 20),
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded order table: eleven order fields plus ``ingested_at``."""
    return read_table(spark, data_dir, ORDERS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw inbound CSV lines, one row per line of each file."""
    return read_table(spark, data_dir, FEED)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of order upserts and deletes."""
    return read_table(spark, data_dir, CORRECTIONS)


def read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the orders' baskets: product, category, quantity and amount."""
    return read_table(spark, data_dir, ITEMS)


def read_city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city with its state and region, as they should be written."""
    return read_table(spark, data_dir, CITY_DIRECTORY)
