"""Training shards from a consistent-hash ring with bounded loads.

Every shard owns many arcs of a hash ring (its virtual nodes).  A document
belongs to the arc that its text's hash falls into, so copies start out
together.  Each shard has room for an equal share of the documents; what does
not fit continues clockwise to the next virtual node whose shard has room.
Row counts of the shards therefore differ by at most one, whatever the input,
and most documents stay with the shard that the plain ring would name.

Only per-arc row counts, whose number is fixed by the ring, reach the driver.
The documents themselves are numbered within (arc, salt) cells, so a text that
makes up a large part of the corpus is spread over many tasks.

Null texts count as empty, repeated ids are separate rows, and an empty table
gives an empty result.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.storage import saved

RING = 1 << 32
VIRTUAL_NODES = 64
SALTS = 64


def ring_arcs(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The ring's virtual nodes clockwise, as (position, shard)."""
    return sorted((crc32(f"shard {shard} node {node}".encode()), shard)
                  for shard in range(shards) for node in range(virtual_nodes))


def allocate(arcs: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Which shard takes which rows of every arc: (arc, first row, end, shard).

    Arcs first fill their own shard; the overflow then walks clockwise to the
    next virtual node whose shard still has room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = {}
    for arc, (_, shard) in enumerate(arcs):
        taken[arc] = min(counts.get(arc, 0), room[shard])
        room[shard] -= taken[arc]
    plan = [(arc, 0, rows, arcs[arc][1]) for arc, rows in taken.items() if rows]
    for arc in range(len(arcs)):
        start, end, node = taken[arc], counts.get(arc, 0), arc
        while start < end:
            node = (node + 1) % len(arcs)
            shard = arcs[node][1]
            rows = min(end - start, room[shard])
            if rows:
                plan.append((arc, start, start + rows, shard))
                room[shard] -= rows
                start += rows
    return plan


def arc_of(position: Column, arcs: list[tuple[int, int]]) -> Column:
    """Index of the first virtual node at or after a ring position."""
    ends = F.array(*[F.lit(end) for end, _ in arcs])
    low, high = F.lit(0), F.lit(len(arcs))
    state = F.struct(low.alias("low"), high.alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
        right = (s["low"] < s["high"]) & (F.get(ends, middle) < position)
        return F.struct(F.when(right, middle + 1).otherwise(s["low"]).alias("low"),
                        F.when(right, s["high"]).otherwise(middle).alias("high"))

    steps = F.array(*[F.lit(i) for i in range(len(arcs).bit_length())])
    return F.aggregate(steps, state, halve, lambda s: s["low"] % len(arcs))


def shard_documents(documents: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Assigns every row of ``documents`` (doc_id, text) to one of ``shards``.

    Returns doc_id, size (bytes of the text plus one), text_crc32, shard and
    slot, the row's place within its shard, counted from 0 without gaps.
    """
    spark = documents.sparkSession
    arcs = ring_arcs(shards, virtual_nodes)
    text = F.coalesce(F.col("text"), F.lit(""))
    position = F.pmod(F.xxhash64(text), F.lit(RING))
    placed = saved(documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        position.alias("position"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
    ).withColumn("arc", arc_of(F.col("position"), arcs)), "shard-positions")

    cells = {(row.arc, row.salt): row["count"] for row in placed.groupBy("arc", "salt").count().collect()}
    counts: dict[int, int] = {}
    offsets = []
    for (arc, salt), rows in sorted(cells.items()):
        offsets.append((arc, salt, counts.get(arc, 0)))
        counts[arc] = counts.get(arc, 0) + rows
    slots = [0] * shards
    pieces = []
    for arc, start, end, shard in allocate(arcs, counts, shards):
        pieces.append((arc, start, end, shard, slots[shard]))
        slots[shard] += end - start

    # Both tables are bounded by the ring's arcs, salts and shards.
    cell_table = F.broadcast(spark.createDataFrame(offsets, "arc int, salt int, before long"))
    piece_table = F.broadcast(spark.createDataFrame(
        pieces, "arc int, start long, end long, shard int, first_slot long"))
    order = Window.partitionBy("arc", "salt").orderBy("position", "text_crc32", "doc_id", "size")
    numbered = (placed.withColumn("number", F.row_number().over(order) - 1)
                .join(cell_table, ["arc", "salt"])
                .withColumn("number", F.col("number") + F.col("before")))
    return (numbered.join(piece_table, "arc")
            .where((F.col("number") >= F.col("start")) & (F.col("number") < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("number") - F.col("start")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of all documents with row counts at most one apart.

    ``grown_shard`` is null: with full shards, one more shard changes every
    shard's share, so rows may also move between the old ones.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
