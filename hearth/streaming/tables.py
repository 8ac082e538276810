"""Stored tables written from micro-batches.

Appends are idempotent per micro-batch: a batch's rows land in partitions
tagged ``batch=<id>`` and are written with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding a
second copy.  Tables that other streams read are published instead: a batch
appears whole, in one rename, and is never rewritten, because a file stream
takes a rewritten file for new data.  Latest-row tables only ever gain the
newest rows of each batch; readers pick the newest row per key.  A batch
therefore costs its own size, and a stop halfway loses nothing.

The upkeep jobs write a table's rows anew into few large files beside it and then
publish a version: a small file that names the folders which now hold the table
up to some batch.  ``read_table`` takes the newest version and the batches after
it.  No file is ever changed or removed, so a reader that started earlier still
finishes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.feeds import latest_by

BATCH_COLUMN = "batch"


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """A stored table, or None when nothing has been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, without rows when nothing has been written yet."""
    stored = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def stream_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The batches of a stored table as a stream; the table may not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).option("basePath", path).parquet(f"{path}/{BATCH_COLUMN}=*")


def append_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Appends one micro-batch's rows; replaying the batch overwrites them."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COLUMN).parquet(path))


def publish(df: DataFrame, target: str, partition_cols: tuple[str, ...] = ()) -> bool:
    """Writes ``df`` as the folder ``target`` in one step; False if that exists.

    The rows are written beside it and moved by one folder rename, so the storage
    must rename folders atomically, as HDFS does.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path
    published = folder(target)
    storage = published.getFileSystem(spark._jsc.hadoopConfiguration())
    if storage.exists(published):
        return False
    staged = f"{target.rsplit('/', 1)[0]}_staged/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_cols).parquet(staged)
    storage.mkdirs(published.getParent())
    if not storage.rename(folder(staged), published):
        raise RuntimeError(f"cannot publish {staged} as {target}")
    return True


def publish_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Publishes one micro-batch's rows once; replaying a published batch changes nothing."""
    publish(df, f"{path}/{BATCH_COLUMN}={int(batch_id)}", partition_cols)


@dataclass(frozen=True)
class Version:
    """What holds a table up to ``last_batch``: folders below ``<path>_packed``,
    each with its number of rows and files and its size."""

    number: int = 0
    last_batch: int = -1
    folders: tuple = ()


VERSION_STORED = "last_batch bigint, folders array<struct<folder: string, rows: bigint, files: bigint, bytes: bigint>>"


def newest_version(spark: SparkSession, path: str) -> Version:
    versions = read_stored(spark, f"{path}_versions", VERSION_STORED)
    numbers = [int(file.split("/number=")[1].split("/")[0]) for file in versions.inputFiles()] if versions is not None else []
    if not numbers:
        return Version()
    row = spark.read.schema(VERSION_STORED).parquet(f"{path}_versions/number={max(numbers)}").first()
    return Version(max(numbers), row.last_batch, tuple(row.folders))


def read_packed(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """Rows of packed folders, with the columns of ``schema``."""
    reader = spark.read.schema(schema).option("basePath", f"{path}_packed")
    return reader.parquet(*[f"{path}_packed/{folder}" for folder in folders]).select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               version: Version | None = None) -> DataFrame | None:
    """A stored table as its newest version and the batches after it hold it, or
    None when nothing has been written yet."""
    version = version or newest_version(spark, path)
    loose = read_stored(spark, path, schema)
    if loose is None or not version.number:
        return loose
    newer = loose.where(F.col(BATCH_COLUMN) > version.last_batch)
    if not version.folders:
        return newer
    return read_packed(spark, path, [f.folder for f in version.folders], loose.schema).unionByName(newer)


def append_latest(df: DataFrame, path: str, batch_id: int, keys: list[str], order: list[Column]) -> None:
    """Appends the newest row per key of one micro-batch."""
    cols = [c for c in df.columns if c not in keys]
    append_batch(latest_by(df, keys, order, cols), path, batch_id)


def read_latest(spark: SparkSession, path: str, keys: list[str], order: list[Column]) -> DataFrame:
    """The row per key that is greatest in ``order`` over all batches."""
    stored = read_table(spark, path).drop(BATCH_COLUMN)
    return latest_by(stored, keys, order, [c for c in stored.columns if c not in keys])
