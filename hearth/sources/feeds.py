"""Topic dumps: one row per record with ``key, value, partition, offset, timestamp``.

``(partition, offset)`` identifies a record; ``timestamp`` is the arrival time.
Batch jobs read a dump folder; streaming jobs read the same layout as a file
stream or, on a cluster with the connector, straight from the broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

ORDER_FEED = "order_feed"
STATUS_FEED = "status_feed"
PING_FEED = "ping_feed"
DISPATCH_FEED = "dispatch_feed"
ISSUE_FEED = "issue_feed"
MENU_CHANGES = "menu_changes"
MENU_ITEMS = "menu_items"
DINERS = "diners"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic dump as a batch DataFrame with the five record columns."""
    return read_table(spark, folder, name).select(*FEED_COLUMNS)


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic dump folder as a stream of records, from the earliest file on.

    ``folder`` holds one or more parquet files, or folders of such files, per
    topic named ``<name>.parquet`` or ``<name>-*.parquet``; new files are picked
    up as they land.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def topic_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a broker topic; needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"),
                      "partition", "offset", "timestamp")


def arrival_order() -> list[Column]:
    """Arrival order of records: timestamp, then partition, then offset."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def arrival_struct() -> Column:
    return F.struct(*arrival_order())


def topic_slice(records: DataFrame, partition: int = 0, offset: int = 0, n: int = 10) -> DataFrame:
    """``n`` records of one partition from an offset on, columns unchanged.

    The predicates reach the parquet scan, so only the row groups around the
    slice are read.
    """
    return (records
            .where((F.col("partition") == F.lit(partition))
                   & (F.col("offset") >= F.lit(offset))
                   & (F.col("offset") < F.lit(offset + n)))
            .select(*FEED_COLUMNS))


def first_arrivals(records: DataFrame) -> DataFrame:
    """Collapse producer retries: one record per (key, value), the first to arrive.

    Uses a hash aggregation with map-side partial aggregation, so a message
    retried very many times does not pile up in one task.
    """
    firsts = (records.groupBy("key", "value")
              .agg(F.min_by(F.struct("partition", "offset", "timestamp"), arrival_struct()).alias("r")))
    return firsts.select("key", "value", "r.partition", "r.offset", "r.timestamp")


def first_arrivals_stream(records: DataFrame, state_bound: str = "1 day") -> DataFrame:
    """Streaming retry removal with state bounded by an arrival-time watermark."""
    return (records.withWatermark("timestamp", state_bound)
            .dropDuplicatesWithinWatermark(["key", "value"]))


def latest_by(records: DataFrame, keys: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (an upsert's current view)."""
    picked = records.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def earliest_by(records: DataFrame, keys: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """One row per key: the row least in ``order``."""
    picked = records.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])

