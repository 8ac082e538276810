"""Change capture of the products table.

Each record's key is JSON such as ``{"id": 12}``.  Its value is an envelope
``{"payload": {"before": P, "after": P, "op": ..., "ts_ms": ...}}``; ``op`` is
``r`` (snapshot), ``c``, ``u`` or ``d``.  A delete is followed by a tombstone,
a record of the same key with a null value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.time import parse_event_time

PRODUCT_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("image", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.LongType()),
])

ENVELOPE = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("before", PRODUCT_IMAGE),
        T.StructField("after", PRODUCT_IMAGE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
])

KEY_SCHEMA = T.StructType([T.StructField("id", T.LongType())])

UPSERT_OPS = ("r", "c", "u")


def unwrap_changes(records: DataFrame) -> DataFrame:
    """One row per change record with key id, op, time and both images.

    ``envelope_ok`` is true for a parseable envelope, false for unreadable
    text and null for a tombstone.  ``deleted`` is true for a delete or a
    tombstone.
    """
    env = F.from_json(F.col("value"), ENVELOPE)
    key = F.from_json(F.col("key"), KEY_SCHEMA)
    df = records.select("key", "value", "partition", "offset", "timestamp",
                        key["id"].alias("key_id"), env["payload"].alias("p"))
    envelope_ok = F.when(F.col("value").isNotNull(), F.col("p").isNotNull())
    deleted = (F.when(F.col("value").isNull(), F.lit(True))
               .when(envelope_ok, F.col("p.after").isNull()))
    return df.select(
        "partition", "offset", "timestamp", "key_id",
        envelope_ok.alias("envelope_ok"),
        F.col("p.op").alias("op"),
        F.col("p.ts_ms").alias("ts_ms"),
        deleted.alias("deleted"),
        F.coalesce(F.col("p.after.id"), F.col("p.before.id")).alias("product_id"),
        F.col("p.after").alias("after"),
    )


def cdc_rows(records: DataFrame) -> DataFrame:
    """The flat per-change view: offset, key id, op, time, delete flag, after-image fields."""
    u = unwrap_changes(records)
    return u.select(
        "offset",
        F.col("key_id").alias("id"),
        "op", "ts_ms", "deleted",
        F.col("after.name").alias("name"),
        F.col("after.category").alias("category"),
        F.col("after.price").alias("price"),
        F.col("after.image").alias("image"),
    )


def image_columns(prefix: str = "after") -> list:
    """After-image fields as table columns, with both audit times as timestamps."""
    return [
        F.col(f"{prefix}.id").alias("id"),
        F.col(f"{prefix}.name").alias("name"),
        F.col(f"{prefix}.description").alias("description"),
        F.col(f"{prefix}.category").alias("category"),
        F.col(f"{prefix}.price").alias("price"),
        F.col(f"{prefix}.image").alias("image"),
        parse_event_time(F.col(f"{prefix}.created_at")).alias("created_at"),
        F.timestamp_millis(F.col(f"{prefix}.updated_at")).alias("updated_at"),
    ]
