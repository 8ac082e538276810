"""Near copies among documents by an LSH forest of MinHash signatures.

A document is the set of its word shingles, and two documents are linked if
their sets are similar enough.  Equal sets are one class from the start.  The
classes' MinHash signatures are sorted in several orders, each beginning with
other components; similar sets share long prefixes and so stand close together.
How deep a prefix must reach adapts to the region: in a crowded one, the
nearest rows in sorted order are those with the longest common prefixes.  Each
class is compared with its neighbours on the full sets, and confirmed links are
joined into components.

The orders are taken in rounds.  Most copies find each other in the first one,
and a region whose rows are all in one component has no link left to add, so
later rounds need the sets of few classes.

Sorted rows are cut into ranges, so no task depends on the size of a group, and
a task emits at most one link for each row.  A region with more rows than a row
is compared with may still hide links, if its rows are not all in one component:
texts of one template that are just not similar enough.  Such regions are searched
once more without that limit, by prefix filtering: two similar sets share one of
their rarest shingles.

Null texts and texts without words have an empty set and are linked with nothing.
Rows that repeat a doc_id are texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.cells import in_cells, whole_cells
from hearth.llm.components import connected_components
from hearth.llm.storage import rows_apart, saved
from hearth.llm.words import mix, shingles, slices, text_buffers, words

ROUNDS = ((0, 2), (2, 6), (6, 16))
ORDERS = ROUNDS[-1][1]
COMPONENTS = 96
KEY_COMPONENTS = 16
MIN_DEPTH = 4
NEIGHBOURS = 256
SLOT_SETS = 4000
PAIRS_AT_ONCE = 1 << 20
TABLE_BITS = 20
SET_BYTES = 6

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, COMPONENTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of a column's texts, sorted within each text:
    (first text, last text exclusive, hashes, offsets).  A text of fewer words
    than ``size`` has one shingle, all its words."""
    data, offsets = text_buffers(column)
    for first, last, piece, ends in slices(data, offsets):
        found = words(piece, ends)
        counts = np.diff(found.first)
        hashes = shingles(found.hashes, size)
        sets = []
        for i in range(last - first):
            start, end = found.first[i], found.first[i + 1]
            if counts[i] >= size:
                own = np.sort(hashes[start:end - size + 1])
                distinct = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=distinct[1:])
                sets.append(own[distinct])
            else:
                sets.append(shingles(found.hashes[start:end], int(counts[i])) if counts[i] else hashes[:0])
        yield first, last, np.concatenate(sets), np.concatenate([[0], np.cumsum(list(map(len, sets)))])


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Set size, a 128-bit digest of the set, and its MinHash signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, offsets in shingle_sets(batch.column(1), size):
                counts = np.diff(offsets)
                full = counts > 0
                signature = np.zeros((last - first, COMPONENTS), ">u2")
                digests = np.zeros((2, last - first), np.uint64)
                if full.any():
                    starts = offsets[:-1][full]
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for i, multiplier in enumerate(_MULTIPLIERS):
                        signature[full, i] = (np.minimum.reduceat(short * multiplier, starts)
                                              * np.uint32(0x9E3779B1)) >> np.uint32(16)
                    digests[0, full] = np.add.reduceat(hashes, starts)
                    digests[1, full] = np.add.reduceat(mix(hashes), starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(counts),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ], ["doc_id", "n_shingles", "digest", "digest2", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest long, digest2 long, signature binary")


def pack(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, big-endian.  Two sets of 20,000 shingles
    share a value by chance about once in a million pairs."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The hashes that ``pack`` stored, as 64-bit integers in the same order."""
    wide = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
    wide[:, -SET_BYTES:] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    return wide.view(">u8").ravel().astype(np.uint64)


def full_sets(placed: DataFrame, size: int) -> DataFrame:
    """The shingle set of every text, as sorted and packed hashes, beside its
    places in the signature orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, offsets in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    batch.column(2).slice(first, last - first),
                    pa.array([pack(hashes[a:b]) for a, b in zip(offsets, offsets[1:])], pa.binary()),
                ], ["node", "places", "shingles"])

    node, places = (placed.schema[c].dataType.simpleString() for c in ("node", "places"))
    return placed.select("node", "text", "places").mapInArrow(
        run, f"node {node}, places {places}, shingles binary")


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(two) - common)


class Linker:
    """Confirms links between neighbours of a sorted signature order."""

    def __init__(self, percent: int):
        self.percent = percent
        self.parents: dict[int, int] = {}
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.region: tuple | None = None
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        self.places: list[np.ndarray] = []

    def root(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def add(self, region: tuple, node: int, component: int, own: np.ndarray) -> Iterator[tuple[int, int]]:
        """Takes the next row, a member of ``component`` already, and yields its
        links with the rows before it, except where earlier links join the two."""
        if component != node:
            self.parents.setdefault(node, component)
        if region != self.region:
            self.region, self.ids, self.sets, self.places = region, [], [], []
        places = (own & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32)
        mine = self.root(node)
        others = [i for i, other in enumerate(self.ids) if self.root(other) != mine]
        if others:
            # No intersection is larger than the number of places that match.
            sizes = np.array([len(self.sets[i]) for i in others])
            self.table[places] = True
            matches = np.add.reduceat(self.table[np.concatenate([self.places[i] for i in others])],
                                      np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
            self.table[places] = False
            enough = (100 + self.percent) * matches >= self.percent * (sizes + len(own))
            for i in np.flatnonzero(enough)[::-1].tolist():
                other = self.ids[others[i]]
                if self.root(other) == self.root(node):
                    continue
                if similar(own, self.sets[others[i]], self.percent):
                    self.parents[self.root(node)] = self.root(other)
                    yield node, other
        self.ids.append(node)
        self.sets.append(own)
        self.places.append(places)
        if len(self.ids) > NEIGHBOURS:
            del self.ids[0], self.sets[0], self.places[0]


def candidates(sets: list[np.ndarray], components: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of sets from different components that could be similar enough, by a
    shingle that is among the rarest of both; a pair may come more than once.

    If sets are taken in order of size, the smaller one of a pair needs only the
    shingles that it may lack beside a set of its own size.
    """
    sizes = np.array(list(map(len, sets)))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((shingle, counts[shingle], owners))
    shingle, place = shingle[order], np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    far = np.flatnonzero(place <= (sizes - -(-percent * sizes // 100))[owners])
    far = far[np.lexsort((sizes[owners[far]], shingle[far]))]
    near = place[far] <= (sizes - -(-2 * percent * sizes // (100 + percent)))[owners[far]]
    edges = np.flatnonzero(np.diff(shingle[far], prepend=-1, append=-1))
    ends = np.repeat(edges[1:], np.diff(edges))
    # Shingles that only one component has lead to no new link.
    own = components[owners[far]]
    mixed = np.minimum.reduceat(own, edges[:-1]) != np.maximum.reduceat(own, edges[:-1])
    first = np.flatnonzero(near & np.repeat(mixed, np.diff(edges)))
    partners = ends[first] - first - 1
    for part in np.split(first, np.flatnonzero(np.diff(np.cumsum(partners) // PAIRS_AT_ONCE)) + 1):
        more = ends[part] - part - 1
        left = np.repeat(part, more)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(more) - more, more)
        pairs = owners[far[np.stack([left, right])]]
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        small, large = np.sort(sizes[pairs], axis=0)
        yield np.unique(np.sort(pairs[:, 100 * small >= percent * large], axis=0), axis=1)


def crowded_links(rows: DataFrame, percent: int, slot_sets: int) -> DataFrame:
    """Links that join components within a region, however many rows it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in whole_cells(batches, "place"):
            nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
            links = []
            for a, b in cells:
                sets = [unpack(own.as_py()) for own in table["shingles"].slice(a, b - a)]
                linker = Linker(percent)
                for pairs in candidates(sets, components[a:b], percent):
                    for i, j in pairs.T.tolist():
                        roots = linker.root(int(components[a + i])), linker.root(int(components[a + j]))
                        if roots[0] != roots[1] and similar(sets[i], sets[j], percent):
                            linker.parents[roots[0]] = roots[1]
                            links.append((int(nodes[a + i]), int(nodes[a + j])))
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                                             ["node", "other"])

    return in_cells(rows, "place", "node", slot_sets).mapInArrow(run, "node long, other long")


def near_copy_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                     slot_sets: int = SLOT_SETS) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) linked by a shingle-set similarity
    of at least ``percent``.

    Returns doc_id, n_shingles and component_id, the group's smallest doc_id.
    """
    if (rows := rows_apart(documents)) is not None:
        numbered = rows.select(F.col("row").alias("doc_id"), "text")
        found = near_copy_groups(numbered, shingle_words, percent, slot_sets).withColumnRenamed("doc_id", "row")
        found = saved(rows.select("row", "doc_id").join(found, "row"), "near-copy-rows")
        least = found.groupBy("component_id").agg(F.min("doc_id").alias("least"))
        return found.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))
    signed = saved(signatures(documents, shingle_words), "near-copy-signatures")
    same = ["digest", "digest2", "n_shingles"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*same)
                    .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "near-copy-classes")

    step = 2 * COMPONENTS // ORDERS
    orders = classes.select("node", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"), "signature").select(
        "node", "order", F.substring(F.concat("signature", "signature"), F.col("order") * step + 1,
                                     F.lit(2 * KEY_COMPONENTS)).alias("key"))
    orders = orders.withColumn("region", F.substring("key", 1, 2 * MIN_DEPTH))
    shared = orders.groupBy("order", "region").count().where("count > 1").drop("count")
    places = (orders.join(shared, ["order", "region"]).groupBy("node")
              .agg(F.collect_list(F.struct("order", "region", "key")).alias("places")))
    sets = saved(full_sets(places.join(documents.select(F.col("doc_id").alias("node"), "text"), "node"), shingle_words),
                 "near-copy-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker = Linker(percent)
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(5)))
            links = [link for order, region, node, component, own in rows
                     for link in linker.add((order, region), node, component, unpack(own))]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                                             ["node", "other"])

    groups = None
    for first, last in ROUNDS:
        taken = F.inline(F.filter("places", lambda place: place["order"].between(first, last - 1)))
        if groups is None:
            rows = sets.select("node", "shingles", F.col("node").alias("component"), taken)
        else:
            rows = sets.select("node", taken).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            mixed = (rows.groupBy("order", "region").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                     .where("least != most").select("order", "region"))
            rows = rows.join(mixed, ["order", "region"]).join(sets.select("node", "shingles"), "node")
        links = (rows.repartitionByRange("order", "key", "node")
                 .sortWithinPartitions("order", "key", "node").select("order", "region", "node", "component", "shingles")
                 .mapInArrow(run, "node long, other long"))
        groups = connected_components(links if groups is None else links.union(groups))
    rows = (sets.select("node", F.inline("places")).join(groups, "node", "left")
            .select("node", "order", "region", F.coalesce("component", "node").alias("component")))
    crowded = saved(rows.groupBy("order", "region").agg(F.count("*").alias("n"), F.min("component").alias("least"),
                                                        F.max("component").alias("most"))
                    .where((F.col("n") > NEIGHBOURS) & (F.col("least") != F.col("most"))).select("order", "region"),
                    "crowded-regions")
    if not crowded.isEmpty():
        rows = (rows.join(crowded, ["order", "region"]).select("node", "component", F.xxhash64("order", "region").alias("place"))
                .join(sets.select("node", "shingles"), "node"))
        groups = connected_components(crowded_links(rows, percent, slot_sets).union(groups))
    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word
    shingles; the first document of each group is marked to be kept."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_copy_groups(documents, 3, 85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
