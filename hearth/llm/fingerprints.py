"""Near copies among documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits: one for every hash bit that is set in over half of a
text's word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

Links are found at anchors.  The fingerprint is cut into so many blocks that one
of them differs in at most one bit.  In each block the anchors are the words of
a code that covers all values within one bit: a Hamming code on 15 bits, the
other bits as they are.  A fingerprint is at home at its nearest anchor and also
visits every anchor where a value one bit away would be at home, so two linked
fingerprints always meet at the home of one of them.  There they are compared in
full.

Equal fingerprints are one class from the start.  An anchor with many
fingerprints is split into cells of bounded size in which every two of them
still meet once.  A cell reports only links that join what was apart, never all
pairs of a dense group.

Null texts and texts without words have fingerprint zero and are linked like any
other.  Each row of a repeated doc_id gets its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearth.llm.cells import in_cells, whole_cells
from hearth.llm.components import connected_components
from hearth.llm.storage import saved

BITS = 64
CODE_BITS = 15
HASH_SEED = 42
WORDS_AT_ONCE = 1 << 16
SLOT_ROWS = 50_000


def _nearest_codewords() -> np.ndarray:
    """The Hamming codeword nearest to every 15-bit value."""
    values = np.arange(1 << CODE_BITS, dtype=np.int64)
    wrong = np.zeros_like(values)
    for place in range(CODE_BITS):
        wrong ^= (values >> place & 1) * (place + 1)
    return values ^ np.where(wrong > 0, 1 << np.maximum(wrong - 1, 0), 0)


_NEAREST = _nearest_codewords()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's shingles, repeats included; zero without words.

    Words are parted by ASCII white space, with A-Z lower-cased.  A text of fewer
    words than a shingle has one shingle, all its words.
    """
    rest, words = (text or "").encode().lower(), []
    counts, total = np.zeros(BITS, np.int64), 0
    while rest:
        new = rest.split(None, WORDS_AT_ONCE)
        rest = new.pop() if len(new) > WORDS_AT_ONCE else b""
        words = words[1 - shingle_words:] + new if shingle_words > 1 else new
        size = shingle_words if total else min(shingle_words, len(words))
        if not size:
            break
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint of every text, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def anchors(prints: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints meet: (index of the fingerprint, anchor, whether it is at home there)."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    found = []
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        values = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        near = np.stack([values] + [values ^ np.uint64(1 << bit) for bit in range(high - low)])
        places = (near >> np.uint64(CODE_BITS) << np.uint64(CODE_BITS)
                  | _NEAREST[near & np.uint64((1 << CODE_BITS) - 1)].astype(np.uint64))
        home = places[0].copy()
        places.sort(axis=0)
        first = np.ones(places.shape, bool)
        first[1:] = places[1:] != places[:-1]
        _, own = np.nonzero(first)
        anchor = places[first]
        found.append((own, anchor.astype(np.int64) * blocks + block, anchor == home[own]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def meetings(classes: DataFrame, blocks: int) -> DataFrame:
    """One row per fingerprint of ``classes`` (node, fingerprint) and anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, prints = (batch.column(i).to_numpy() for i in (0, 1))
            own, anchor, home = anchors(prints.view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor, home, nodes[own], prints[own]))),
                                             ["anchor", "home", "node", "fingerprint"])

    return classes.select("node", "fingerprint").mapInArrow(
        run, "anchor long, home boolean, node long, fingerprint long")


def joining_links(prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the fingerprints at home here with all others of a cell, as pairs
    of indices, without those between fingerprints that earlier links join."""
    firsts, seconds = [], []
    waiting = home.copy()
    for start in np.flatnonzero(home).tolist():
        if not waiting[start]:
            continue
        # What is at home here and has been reached before has met everything.
        waiting[start] = False
        rest = np.flatnonzero(waiting | ~home)
        values, reached = prints[rest], [start]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(values ^ prints[one]) <= distance
            if near.any():
                found, rest, values = rest[near], rest[~near], values[~near]
                firsts.append(np.full(len(found), one))
                seconds.append(found)
                found = found[home[found]]
                waiting[found] = False
                reached += found.tolist()
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *seconds])


def cell_links(rows: DataFrame, distance: int) -> DataFrame:
    """Links within every cell, as (node, other)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in whole_cells(batches, "anchor"):
            home, nodes, prints = (table[c].to_numpy() for c in ("home", "node", "fingerprint"))
            found = [(np.zeros(0, np.int64),) * 2]
            for a, b in cells:
                pair = joining_links(prints[a:b].view(np.uint64), home[a:b], distance)
                found.append(tuple(nodes[a:b][side] for side in pair))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["node", "other"])

    return rows.mapInArrow(run, "node long, other long")


def fingerprint_groups(marked: DataFrame, distance: int = 4, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Groups of rows (doc_id, fingerprint) linked by fingerprints that differ in
    at most ``distance`` bits, 6 at most.

    Returns doc_id, fingerprint and component_id, the group's smallest doc_id.
    """
    if not 0 <= distance <= 6:
        raise ValueError("distance must be between 0 and 6")
    blocks = distance // 2 + 1
    marked = saved(marked.select("doc_id", "fingerprint"), "fingerprints")
    classes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    rows = meetings(classes.where("node IS NOT NULL"), blocks)
    groups = connected_components(cell_links(in_cells(rows, "anchor", "fingerprint", slot_rows), distance))
    named = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents in hexadecimal digits, and the groups of
    documents whose fingerprints differ in at most four bits."""
    groups = fingerprint_groups(fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
