"""Comparing the rows of a key with each other in cells of bounded size.

A key with few rows is one cell.  A crowded key's rows are dealt into slots, and
every two slots share one cell, so any two rows of a key still meet.  Rows of one
slot may meet in several cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import saved


def in_cells(rows: DataFrame, key: str, dealt_by: str, slot_rows: int) -> DataFrame:
    """``rows`` with a column ``cell``, together with ``key`` the name of a cell
    of about twice ``slot_rows`` rows at most.  Rows that are equal in
    ``dealt_by`` share a slot.  All rows lie sorted by cell."""
    crowded = saved(rows.groupBy(key).count().where(F.col("count") > slot_rows)
                    .select(key, F.ceil(F.col("count") / slot_rows).alias("slots")), "crowded-keys")
    alone = F.lit(0).cast("long")
    if crowded.isEmpty():
        rows = rows.withColumn("cell", alone)
    else:
        slot = F.pmod(F.xxhash64(dealt_by), "slots")
        others = F.filter(F.sequence(alone, F.col("slots") - 1), lambda other: other != slot)
        shared = F.transform(others, lambda other: F.least(slot, other) * F.col("slots") + F.greatest(slot, other))
        rows = (rows.join(crowded, key, "left")
                .withColumn("cell", F.explode(F.when(F.col("slots").isNull(), F.array(alone)).otherwise(shared)))
                .drop("slots"))
    return rows.repartition(key, "cell").sortWithinPartitions(key, "cell")


def whole_cells(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Sorted rows regrouped so that no cell is parted, with the first and last
    row (exclusive) of every cell that has more than one."""
    held: list[pa.RecordBatch] = []

    def cells(table: pa.Table) -> np.ndarray:
        changes = [np.diff(table[column].to_numpy()) != 0 for column in (key, "cell")]
        return np.concatenate([[0], np.flatnonzero(changes[0] | changes[1]) + 1])

    def ready(table: pa.Table, edges: np.ndarray) -> tuple[pa.Table, list[tuple[int, int]]]:
        more = np.diff(edges) > 1
        return table, list(zip(edges[:-1][more].tolist(), edges[1:][more].tolist()))

    for batch in batches:
        if len(batch):
            table = pa.Table.from_batches([*held, batch])
            edges = cells(table)
            if len(edges) > 1:
                yield ready(table.slice(0, int(edges[-1])), edges)
            held = table.slice(int(edges[-1])).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield ready(table, np.array([0, len(table)]))
