"""Nearest vectors by cosine, from one navigable small-world graph per shard.

Distinct vectors are dealt into shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, stored as flat arrays of neighbours,
one per layer.  Blocks of queries then walk every shard's graph, many queries
at a time, and the best answers of all shards are merged.  Equal vectors share
one node, so a vector that occurs very often neither crowds a graph nor hides
others.

Vectors that are null, zero or hold null or non-finite components take no part.
Only vectors of one length are compared.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.storage import saved

LINKS = 16
BUILD_BEAM = 64
SEARCH_BEAM = 96
BATCH = 512
SHARD_VECTORS = 8192
# So many blocks of queries search a shard in one task.
TASK_BLOCKS = 8


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries together: the nodes found
    and their similarity, best first.  Unfilled places have similarity -inf."""
    count = len(queries)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, -1] = True
    seen[rows, entries] = True
    nodes = np.full((count, beam), len(links), np.int64)
    near = np.full((count, beam), -np.inf, np.float32)
    width = min(beam, entries.shape[1])
    nodes[:, :width] = entries[:, :width]
    near[:, :width] = np.einsum("qed,qd->qe", vectors[entries[:, :width]], queries)
    open_ = near > -np.inf
    steps = min(4, beam)
    while True:
        value = np.where(open_, near, -np.inf)
        best = np.argpartition(-value, steps - 1, axis=1)[:, :steps]
        active = np.flatnonzero(np.take_along_axis(open_, best, 1).any(axis=1))
        if not len(active):
            break
        best = best[active]
        own = active[:, None]
        expand = np.where(open_[own, best], nodes[own, best], len(links))
        open_[own, best] = False
        found = np.where(expand[:, :, None] < len(links), links[np.minimum(expand, len(links) - 1)], len(links))
        found = np.sort(found.reshape(len(active), -1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = len(links)
        fresh = ~seen[own, found]
        seen[own, found] = True
        near_found = np.full(found.shape, -np.inf, np.float32)
        which, place = np.nonzero(fresh)
        near_found[which, place] = np.einsum("nd,nd->n", vectors[found[which, place]], queries[active[which]])
        all_near = np.concatenate([near[active], near_found], axis=1)
        keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, keep, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), keep, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), keep, 1) & (near[active] > -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)


def diverse(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, up to ``links`` that are nearer to the row's
    vector than to any candidate already chosen; the nearest others fill up."""
    order = np.argsort(-near, axis=1, kind="stable")
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[np.minimum(nodes, len(vectors) - 1)]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    taken = np.zeros(len(nodes), np.int64)
    for i in range(nodes.shape[1]):
        nearest = np.where(chosen[:, :i], between[:, i, :i], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, i] = (near[:, i] > nearest) & (near[:, i] > -np.inf) & (taken < links)
        taken += chosen[:, i]
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    picked = np.take_along_axis(nodes, rank, 1)
    return np.where(np.take_along_axis(near, rank, 1) > -np.inf, picked, -1)


def padded(links: np.ndarray, size: int) -> np.ndarray:
    """Neighbours with ``size`` in place of the empty mark."""
    return np.where(links < 0, size, links)


def build_layer(vectors: np.ndarray, links: int, above: list[np.ndarray]) -> np.ndarray:
    """Links every node of a layer: batches of new nodes search what is there
    already, among themselves too, and their neighbours link back to them."""
    size = len(vectors)
    graph = np.full((size, links), -1, np.int64)
    done = 0
    while done < size:
        end = min(size, done + min(max(done, 64), BATCH))
        new = vectors[done:end]
        inner = new @ new.T
        np.fill_diagonal(inner, -np.inf)
        width = min(BUILD_BEAM, end - done)
        close = np.argpartition(-inner, width - 1, axis=1)[:, :width]
        nodes, near = close + done, np.take_along_axis(inner, close, 1)
        if done:
            found, value = search_layer(vectors[:done], padded(graph[:done], done), new,
                                        descend(vectors, above, new, done), BUILD_BEAM)
            nodes, near = np.concatenate([found, nodes], axis=1), np.concatenate([value, near], axis=1)
        graph[done:end] = diverse(vectors[:end], nodes, near, links)
        # Links back: each neighbour chooses again among its old and new links.
        source, place = np.nonzero(graph[done:end] >= 0)
        target = graph[done:end][source, place]
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[target], new[source]), target))
        target, source = target[order], source[order] + done
        heads, starts, counts = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(starts, counts)
        kept = rank < 2 * links
        incoming = np.full((len(heads), 2 * links), -1, np.int64)
        incoming[np.repeat(np.arange(len(heads)), counts)[kept], rank[kept]] = source[kept]
        options = np.concatenate([graph[heads], incoming], axis=1)
        options[:, links:][(options[:, links:, None] == options[:, None, :links]).any(axis=2)] = -1
        value = np.einsum("nmd,nd->nm", vectors[options], vectors[heads])
        graph[heads] = diverse(vectors[:end], options, np.where(options < 0, -np.inf, value), links)
        done = end
    return graph


def descend(vectors: np.ndarray, above: list[np.ndarray], queries: np.ndarray, size: int) -> np.ndarray:
    """Entry nodes for the layer below: the best of the top layer's first nodes,
    improved by a narrow search of each layer on the way down."""
    top = min(64, size, len(above[0]) if above else size)
    near = queries @ vectors[:top].T
    width = min(4, top)
    entries = np.argpartition(-near, width - 1, axis=1)[:, :width]
    for layer in above:
        if len(layer) <= size:
            nodes, near = search_layer(vectors[:len(layer)], padded(layer, len(layer)), queries, entries, 4)
            entries = np.where(near > -np.inf, nodes, nodes[:, :1])
    return entries


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, top first.  Each layer holds the first
    nodes of the one below; the last holds all."""
    sizes = [len(vectors)]
    while sizes[-1] > 16 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layers.append(build_layer(vectors[:size], 2 * LINKS if size == len(vectors) else LINKS, layers))
    return layers


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each left row with its right rows, in double precision."""
    left, right = left.astype(np.float64), right.astype(np.float64)
    return np.einsum("qd,qkd->qk", left, right) / (
        np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=2))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a finite, non-zero vector without nulls, as vec_id, vector and
    its length."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & good & F.exists("vector", lambda x: x != 0))
            .withColumn("length", F.size("vector")))


def build_index(vectors: DataFrame, members: int) -> DataFrame:
    """One row per shard with its graph as flat arrays.  Each node carries the
    ``members`` smallest ids that share its vector, all that a search can use."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    nodes = saved(vectors.withColumn("member", F.row_number().over(order)).where(F.col("member") <= members)
                  .groupBy("vector", "length").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-nodes")
    shards = -(-nodes.count() // SHARD_VECTORS) or 1

    def build(table: pa.Table) -> pa.Table:
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        own = flat.reshape(table.num_rows, -1)
        # Graph layers take nodes in order, so the order must be a random one.
        order = np.random.default_rng(5).permutation(np.lexsort(own[:, :4].T))
        layers = build_graph(unit(own[order]))
        ids = table.column("ids").combine_chunks().take(pa.array(order))
        return pa.table({
            "shard": table.column("shard")[:1], "length": table.column("length")[:1],
            "vectors": pa.array([own[order].tobytes()], pa.binary()),
            "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "layers": pa.array([[layer.astype(np.int32).tobytes() for layer in layers]], pa.list_(pa.binary())),
            "links": pa.array([[layer.shape[1] for layer in layers]], pa.list_(pa.int32())),
        })

    return saved(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                 .groupBy("length", "shard").applyInArrow(build, "shard int, length int, vectors binary, "
                                                          "ids array<array<long>>, layers array<binary>, links array<int>"),
                 "vector-graphs")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to every row of ``queries`` (both
    vec_id, embedding), the query's own id left out.

    Returns query_id, rank from 1, vec_id and score, the cosine.
    """
    graphs = build_index(usable(vectors), k + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                for start in range(0, len(rows), BATCH):
                    part = rows.slice(start, BATCH)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(length)], pa.int32()), pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                        pa.array([part.column(1).flatten().to_numpy().tobytes()], pa.binary())],
                        ["length", "query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["queries"]).reshape(-1, row["length"])
                there = np.frombuffer(row["vectors"]).reshape(-1, row["length"])
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                layers = [np.frombuffer(layer, np.int32).reshape(-1, links).astype(np.int64)
                          for layer, links in zip(row["layers"], row["links"])]
                flat, targets = unit(there), unit(own)
                nodes, near = search_layer(flat, padded(layers[-1], len(there)), targets,
                                           descend(flat, layers[:-1], targets, len(there)), SEARCH_BEAM)
                nodes, near = nodes[:, :4 * k], near[:, :4 * k]
                scores = cosines(own, there[np.minimum(nodes, len(there) - 1)])
                out = []
                for query, found, values, good in zip(query_ids.tolist(), nodes.tolist(), scores.tolist(), near > -np.inf):
                    rows = [(-value, vec_id) for node, value, there_ in zip(found, values, good) if there_
                            for vec_id in row["ids"][node] if vec_id != query]
                    out += [(query, vec_id, -value) for value, vec_id in sorted(rows)[:k]]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in
                                                  enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "vec_id", "score"])

    targets = saved(usable(queries), "vector-queries")
    count = -(-targets.count() // BATCH) or 1
    blocks = targets.repartition(count).mapInArrow(pack, "length int, query_ids binary, queries binary")
    # Every block meets every shard, each in a task of its own, which gets a copy of
    # the shard's graph for so many blocks.
    shards, parts = (graphs.agg(F.max("shard")).first()[0] or 0) + 1, -(-count // TASK_BLOCKS)
    keys = ["length", "shard", "part"]
    everywhere = (blocks.withColumn("part", F.pmod(F.xxhash64("query_ids"), F.lit(parts)).cast("int"))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    copies = graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (copies.repartition(shards * parts, *keys).join(everywhere.repartition(shards * parts, *keys), keys)
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
