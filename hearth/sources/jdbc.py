"""Snapshots of shop database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, read with one pushed-down query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_snapshot(spark: SparkSession, url: str, table: str, columns: list[str], partition_column: str = "id",
                  num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A projected snapshot of ``table`` read in parallel ranges of ``partition_column``.

    Spark splits ``[min, max]`` into ``num_partitions`` strides; the first
    range also takes nulls and values below, the last values above, so no
    row is lost or read twice however the ids are spread.  Only
    ``columns`` are selected, so the database sends nothing else.
    """
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, partition_column, props)
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=max(hi, lo + 1),
                         numPartitions=num_partitions, properties=props)
    return df.select(*[F.col(c) for c in columns])
