"""Removal of passages that repeat anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same text or another.  Repeats are read off the suffix
order of a collection of texts, cut off at ``length`` bytes and built column by
column: every round puts one more symbol in front of each suffix, moves all of
them to their new places as the Burrows-Wheeler transform has it, and updates
which neighbours share their whole prefix.

To spread that over a cluster, each string gets a key that depends on nothing
but its bytes: the least hash of the 64-byte grams in it.  Equal strings have
equal keys, so only runs of strings whose key occurs more than once are looked
at again.  Runs that are equal as a whole repeat entirely; one of them, and
every run that differs, goes with its neighbours of the same key into a
collection.  Keys and flags travel packed, one piece per chunk of texts.

Null texts count as empty.  Texts shorter than ``length`` stay as they are.
Rows that repeat a doc_id are texts of their own, and each gets a result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import rows_apart, saved
from hearth.llm.words import byte_values, mix, prefix_hashes, slices, span_hashes, text_buffers

GRAM = 64
MAX_RUN = 256
CHUNK_BYTES = 16 << 20
RANGE_ENTRIES = 1 << 22
COLLECTION_BYTES = 1 << 18
REPEATS, JOINS_COLLECTION = 1, 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a key, for all texts of a slice: text,
    first start within it, number of starts, key, digest of the bytes that the
    run covers, and whether the run's own strings could repeat in it."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    sums = prefix_hashes(byte_values(data))
    starts = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, starts, starts + GRAM)
    keys = sliding_minimum(grams, length - GRAM + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:len(keys)] == owner[length - 1:]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:len(keys)] != owner[:len(keys) - 1])
    heads = np.flatnonzero(new)
    sizes = np.diff(heads)
    heads = heads[:-1]
    pieces = -(-sizes // MAX_RUN)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(heads, pieces) + part * MAX_RUN
    count = np.minimum(np.repeat(sizes, pieces) - part * MAX_RUN, MAX_RUN)
    good = inside[first]
    first, count = first[good], count[good]
    # A string can only repeat within its run if the gram behind the key does.
    last = first + count + length - GRAM
    spots = np.flatnonzero(is_key_gram(grams, keys, length - GRAM + 1))
    values, kinds = np.unique(grams[spots], return_inverse=True)
    places = np.sort((kinds << 32) + spots)
    own = np.searchsorted(values, keys[first]) << 32
    held = np.searchsorted(places, own + last) - np.searchsorted(places, own + first)
    # Least hashes crowd near zero; mixed, they spread evenly over ranges of keys.
    return (owner[first], first - offsets[owner[first]], count, mix(keys[first]),
            span_hashes(sums, first, first + count + length - 1), held > 1)


def is_key_gram(grams: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Whether each gram is the key of some string that holds it."""
    ends = np.concatenate([np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)])
    # The largest key among the strings over a gram equals the gram if it is one.
    return ~sliding_minimum(~ends, width) == grams


def chunk_runs(documents: DataFrame, length: int) -> DataFrame:
    """The runs of all ``documents``, packed into one row per chunk of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last, piece, ends in slices(data, offsets, CHUNK_BYTES):
                parts = []
                for start, _, part, part_ends in slices(piece, ends):
                    texts, *others = string_runs(part, part_ends, length)
                    parts.append((texts + start, *others))
                texts, starts, counts, keys, digests, inner = (np.concatenate(c) for c in zip(*parts))
                order = np.argsort(keys, kind="stable")
                yield pa.RecordBatch.from_arrays([
                    pa.array([int.from_bytes(os.urandom(8)) >> 1]), pa.array([len(keys)]),
                    pa.ListArray.from_arrays(np.array([0, last - first], np.int32), batch.column(0).slice(first, last - first)),
                    *(pa.array([column[order].tobytes()], pa.binary()) for column in (
                        texts.astype(np.int32), starts.astype(np.int32), counts.astype(np.int32), keys, digests, inner)),
                ], ["chunk", "n_runs", "doc_ids", "texts", "starts", "counts", "keys", "digests", "inner"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"chunk long, n_runs long, doc_ids array<{kind}>, texts binary, starts binary, counts binary, "
             "keys binary, digests binary, inner binary")


def flag_runs(keys: np.ndarray, digests: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """What to do with each run, given all runs of its key."""
    order = np.lexsort((digests, keys))
    keys, digests = keys[order], digests[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_run = new_key | np.concatenate([[True], digests[1:] != digests[:-1]])
    run, key = np.cumsum(new_run) - 1, np.cumsum(new_key) - 1
    copies = np.bincount(run)[run]
    kinds = np.bincount(key, new_run)[key]
    collected = new_run & ((kinds > 1) | (inner[order] & (copies == 1)))
    flags = np.empty(len(keys), np.uint8)
    flags[order] = REPEATS * (copies > 1) + JOINS_COLLECTION * collected
    return flags


def flagged(chunks: DataFrame, ranges: int) -> DataFrame:
    """Flags of every chunk's runs, in pieces by range of keys."""
    width = (1 << 64) // ranges + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, *packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                columns = [np.frombuffer(p, kind) for p, kind in zip(packed, (np.uint64, np.uint64, bool))]
                cuts = np.searchsorted(columns[0], np.array([i * width for i in range(ranges)], np.uint64)).tolist()
                pieces = list(zip(cuts, [*cuts[1:], len(columns[0])]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(ranges), pa.int32()), pa.array([chunk] * ranges),
                     *(pa.array([c[a:b].tobytes() for a, b in pieces], pa.binary()) for c in columns)],
                    ["range", "chunk", "keys", "digests", "inner"])

    def flag(table: pa.Table) -> pa.Table:
        columns = [[np.frombuffer(p, kind) for p in table.column(name).to_pylist()]
                   for name, kind in (("keys", np.uint64), ("digests", np.uint64), ("inner", bool))]
        lengths = np.cumsum([0, *map(len, columns[0])])
        flags = flag_runs(*map(np.concatenate, columns)) if lengths[-1] else np.zeros(0, np.uint8)
        return pa.table({"range": table.column("range"), "chunk": table.column("chunk"),
                         "flags": pa.array([flags[a:b].tobytes() for a, b in zip(lengths, lengths[1:])], pa.binary())})

    return (chunks.select("chunk", "keys", "digests", "inner")
            .mapInArrow(split, "range int, chunk long, keys binary, digests binary, inner binary")
            .groupBy("range").applyInArrow(flag, "range int, chunk long, flags binary"))


def marked_runs(chunks: DataFrame, flags: DataFrame) -> DataFrame:
    """The flagged runs of each document that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, *packed, pieces in zip(*(batch.column(i) for i in range(6))):
                flags = np.frombuffer(b"".join(pieces.as_py()), np.uint8)
                texts, starts, counts, keys = (np.frombuffer(p.as_py(), kind) for p, kind in
                                               zip(packed, (np.int32, np.int32, np.int32, np.uint64)))
                found = np.flatnonzero(flags)
                found = found[np.lexsort((starts[found], texts[found]))]
                owners, first = np.unique(texts[found], return_index=True)
                cuts = [*first.tolist(), len(found)]
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values.take(pa.array(owners)),
                    *(pa.array([column[found[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                      for column in (starts, counts, keys, flags))],
                    ["doc_id", "starts", "counts", "keys", "flags"])

    pieces = flags.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "flags"))).alias("pieces"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return (chunks.join(pieces, "chunk").select("doc_ids", "texts", "starts", "counts", "keys", "pieces.flags")
            .mapInArrow(run, f"doc_id {kind}, starts binary, counts binary, keys binary, flags binary"))


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal another one.

    Column by column from the right, each round puts one more symbol in front
    of every string.  Taking the strings by that symbol, and otherwise in the
    order they had, is the step from one suffix order to the next that the
    Burrows-Wheeler transform describes; strings equal so far share a class.
    """
    order = np.arange(len(starts))
    spots = starts.astype(np.int64)
    classes = np.zeros(len(starts), np.int32)
    new = np.ones(len(starts), bool)
    for column in range(length - 1, -1, -1):
        symbols = data[spots + column]
        moves = np.argsort(symbols, kind="stable")
        spots, order, classes, symbols = spots[moves], order[moves], classes[moves], symbols[moves]
        new[1:] = (symbols[1:] != symbols[:-1]) | (classes[1:] != classes[:-1])
        np.cumsum(new, out=classes)
    alone = new & np.append(new[1:], True)
    repeats = np.empty(len(starts), bool)
    repeats[order] = ~alone
    return repeats


def collected_repeats(documents: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """String starts that the collections find repeated, per document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, *packed in zip(*(batch.column(i).to_pylist() for i in range(6))):
                text = text.encode()
                starts, counts, keys, flags = (np.frombuffer(p, kind) for p, kind in
                                               zip(packed, (np.int32, np.int32, np.int64, np.uint8)))
                for i in np.flatnonzero(flags & JOINS_COLLECTION).tolist():
                    start = int(starts[i])
                    out.append((int(keys[i]), doc_id, start, not flags[i] & REPEATS,
                                text[start:start + int(counts[i]) + length - 1]))
            for first in range(0, len(out), 20_000):
                part = list(zip(*out[first:first + 20_000]))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    part, (pa.int64(), id_type, pa.int32(), pa.bool_(), pa.binary()))],
                    ["key", "doc_id", "start", "open", "bytes"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if size >= COLLECTION_BYTES and row[0] != group[-1][0]:
                    yield found(group)
                    group, size = [], 0
                group.append(row)
                size += len(row[4])
        if group:
            yield found(group)

    def found(group: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(row[4]) for row in group])
        counts = sizes - length + 1
        ends = np.cumsum(counts)
        within = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        marks = repeated_strings(np.frombuffer(b"".join(row[4] for row in group), np.uint8),
                                 np.repeat(np.cumsum(sizes) - sizes, counts) + within, length)
        rows = [(row[1], (np.flatnonzero(marks[end - count:end]) + row[2]).astype(np.int32).tobytes())
                for row, end, count in zip(group, ends, counts) if row[3]]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.binary())],
                                          ["doc_id", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    id_type = pa.int32() if kind == "int" else pa.int64()
    with_collected = marked.where(F.expr(f"exists(split(hex(flags), '(?<=\\\\G..)'), f -> f in "
                                         f"('0{JOINS_COLLECTION}', '0{JOINS_COLLECTION + REPEATS}'))"))
    return (documents.select("doc_id", "text").join(with_collected, "doc_id")
            .mapInArrow(cut, f"key long, doc_id {kind}, start int, open boolean, bytes binary")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(collect, f"doc_id {kind}, found binary")
            .groupBy("doc_id").agg(F.collect_list("found").alias("found")))


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Takes repeated passages out of ``documents`` (doc_id, text).

    Returns doc_id, n_bytes, spans (start and end of each removed run, in bytes)
    and kept, the remaining bytes; they may end inside a character.
    """
    if (rows := rows_apart(documents)) is not None:
        found = remove_repeats(rows.select(F.col("row").alias("doc_id"), "text"), length).withColumnRenamed("doc_id", "row")
        return rows.select("row", "doc_id").join(found, "row").drop("row")
    chunks = saved(chunk_runs(documents, length), "passage-runs")
    ranges = (chunks.agg(F.sum("n_runs")).first()[0] or 0) // RANGE_ENTRIES + 1
    marked = saved(marked_runs(chunks, flagged(chunks, ranges)), "passage-marks")
    found = collected_repeats(documents, marked, length)
    repeats = saved(marked.select("doc_id", "starts", "counts", "flags").join(found, "doc_id", "left"), "passage-repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                spans, kept, sizes = [], [], []
                for text, starts, counts, flags, more in zip(*(part.column(i).to_pylist() for i in range(1, 6))):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    sizes.append(len(data))
                    change = np.zeros(len(data) + 1, np.int64)
                    if starts:
                        whole = np.frombuffer(flags, np.uint8) & REPEATS > 0
                        begin = np.frombuffer(starts, np.int32)[whole]
                        np.add.at(change, begin, 1)
                        np.add.at(change, begin + np.frombuffer(counts, np.int32)[whole] + length - 1, -1)
                        single = np.frombuffer(b"".join(more or []), np.int32)
                        np.add.at(change, single, 1)
                        np.add.at(change, single + length, -1)
                    gone = np.cumsum(change) > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
                    kept.append(data[~gone[:-1]].tobytes())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(repeats, "doc_id", "left").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats in passages of 200 bytes or more, and a
    digest of what remains."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 200).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
