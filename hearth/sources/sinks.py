"""Keyed JSON messages for downstream consumers and their sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, e.g. ``2026-03-02T10:15:30.123Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def keyed_json(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """``key, value`` string columns, the value serialised with nulls kept."""
    return df.select(key.cast("string").alias("key"), F.to_json(value, JSON_OPTIONS).alias("value"))


def menu_messages(menu: DataFrame) -> DataFrame:
    """Products as messages keyed by the id in decimal text."""
    value = F.struct(F.col("id").cast("string").alias("id"), "name", "description", "category",
                     "image", "price")
    return keyed_json(menu, F.col("id"), value)


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Batch write of keyed messages to a folder (parquet, one row per message)."""
    messages.write.mode(mode).parquet(path)


def topic_sink(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Streams keyed messages to a broker topic; needs the Kafka connector."""
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
