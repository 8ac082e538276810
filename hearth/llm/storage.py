"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import shared_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below ``spark.checkpoint.dir`` and reads it back.

    Later steps read the same rows however often they run, and losing an
    executor loses none of them.
    """
    path = f"{shared_root(df.sparkSession)}/hearth-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_apart(documents: DataFrame) -> DataFrame | None:
    """``documents`` (doc_id, text) with a number for each row in ``row``, if a
    doc_id is null or repeats; None if doc_id tells all rows apart already."""
    ids = documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if ids.isEmpty():
        return None
    return saved(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-rows")
