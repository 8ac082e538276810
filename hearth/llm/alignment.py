"""Alignment of the tokens that two tokenizers make of the same texts.

The first tokenizer (A) is a byte-level vocabulary and encodes a space and the
text; the second (B) has pieces with byte fallback and adds that space itself.
Both cut the same bytes, so tokens align where their byte ranges overlap.

Byte offsets where a token of either side ends part the text into groups.  They
are found by pointer jumping: every token points to the token that reaches
farthest right among those it overlaps, and following pointers twice as far in
each step leads all tokens of a group to its last one.

A pair of ids is linked in a document if two such tokens overlap there.  Counting
the documents of each pair tells which tokens correspond.  Texts are taken in
chunks of bounded size: a chunk sends each of its pairs once to be counted and
gets the counts back, so a pair that stands in every document is no hot key.

Null and empty texts have no tokens, and neither have texts that a tokenizer
changes, so that its tokens do not spell the text.  A text is encoded whole, and
memory grows with the longest one.  A row that repeats a doc_id counts as a
document of its own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from hearth.llm.bpe import WORD_PATTERN, TrieEncoder, byte_alphabet
from hearth.llm.storage import saved
from hearth.llm.words import slices, text_buffers

CHUNK_BYTES = 1 << 21
LINK_COLUMNS = ["chunk", "places", "times"]
COMMA, BAR, SEMICOLON = range(3)


def plain_tokens(vocabulary: str) -> dict[bytes, int]:
    """The bytes and ids of a vocabulary file's tokens without special ones."""
    spec, alphabet = json.loads(vocabulary), byte_alphabet()
    special = {token["content"] for token in spec.get("added_tokens", [])}
    return {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def check_vocabulary(vocabulary: str) -> None:
    """Raises ValueError unless a vocabulary's ids alone tell how texts are encoded.

    They do if merges are listed in the order of the ids they make, and if the
    bytes of every token encode to just that token: two neighbours whose bytes
    make up a token are then always those that its merge names.
    """
    encoder = TrieEncoder(vocabulary)
    made = list(encoder.parts)
    if made != sorted(made) or not all(map(encoder.is_whole, encoder.id_of.values())):
        raise ValueError("the vocabulary's ids do not tell how texts are encoded")


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, vocabulary: str, pieces: bytes):
        ranks = plain_tokens(vocabulary)
        self.encode_a = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.size_b = self.pieces.get_piece_size()
        self.bytes_b = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(self.size_b)]
        self.length_a, self.length_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.written = [f"{i}{sign}" for i in range(max(len(self.bytes_a), self.size_b)) for sign in ",|;"]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of A and B, none if either does not spell the text."""
        if text:
            own = text.decode()
            a = self.encode_a(" " + own)
            b = self.pieces.encode(own, num_threads=1)
            spelt = b" " + text
            if (b"".join(map(self.bytes_a.__getitem__, a)) == spelt
                    and b"".join(map(self.bytes_b.__getitem__, b)) == spelt):
                return np.array(a, np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[bytes]) -> tuple[dict[str, list | np.ndarray], dict[str, np.ndarray]]:
        """Columns of results per text, and the id pairs linked in these texts
        with the number of texts of each.  ``places`` are a text's pairs, as
        indices of these, and ``times`` how often each is linked there."""
        encoded = [self.encode(text) for text in texts]
        first_a, first_b = (np.cumsum([0] + [len(ids[side]) for ids in encoded]) for side in (0, 1))
        ids_a, ids_b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        last_a, last_b = group_ends(ends_a, ends_b)

        # The groups' tokens in order, each group's tokens of A before those of B.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(ids_a))), np.searchsorted(last_b, np.arange(len(ids_b)))
        order = np.concatenate([np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a],
                                np.arange(len(ids_b)) + last_a[group_b] + 1])
        signs_a, signs_b = np.full(len(ids_a), COMMA), np.full(len(ids_b), COMMA)
        signs_a[last_a], signs_b[last_b] = BAR, SEMICOLON
        codes = np.empty(len(order), np.int64)
        codes[order] = np.concatenate([3 * ids_a + signs_a, 3 * ids_b + signs_b])
        first = (first_a + first_b).tolist()
        groups = ["".join(map(self.written.__getitem__, codes[a:b].tolist()))[:-1] for a, b in zip(first, first[1:])]

        # Between two neighbouring token ends lies one token of each side: a link.
        cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        token_a = np.searchsorted(ends_a, cuts)
        text = np.searchsorted(first_a, token_a, side="right") - 1
        pairs = ids_a[token_a] * self.size_b + ids_b[np.searchsorted(ends_b, cuts)]
        links = np.searchsorted(text, np.arange(len(texts) + 1))
        own = [np.unique(pairs[a:b], return_counts=True) for a, b in zip(links, links[1:])]
        distinct = np.concatenate([ids for ids, _ in own])
        found, documents = np.unique(distinct, return_counts=True)
        places = np.split(np.searchsorted(found, distinct).astype(np.uint32), np.cumsum([len(ids) for ids, _ in own])[:-1])
        return {
            "n_a": np.diff(first_a), "n_b": np.diff(first_b),
            "n_groups": np.diff(np.searchsorted(last_a, first_a)), "n_links": np.diff(links), "groups": groups,
            "places": [p.tobytes() for p in places], "times": [t.astype(np.uint32).tobytes() for _, t in own],
        }, {"a": found // self.size_b, "b": found % self.size_b, "documents": documents}


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of A and of B in every group, from the tokens' end offsets."""
    size = len(ends_a)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # B's tokens are numbered after A's.  The last token of B in a group ends
    # with one of A and points to itself.
    over_b = np.searchsorted(ends_a, ends_b)
    target = np.concatenate([np.searchsorted(ends_b, ends_a) + size,
                             np.where(ends_a[over_b] == ends_b, np.arange(len(ends_b)) + size, over_b)])
    while not np.array_equal(further := target[target], target):
        target = further
    group_a, group_b = target[:size], target[size:]
    return (np.flatnonzero(np.append(group_a[1:] != group_a[:-1], True)),
            np.flatnonzero(np.append(group_b[1:] != group_b[:-1], True)))


_aligners: dict[int, Aligner] = {}


def aligner(vocabulary: str, pieces: bytes) -> Aligner:
    """The worker's aligner, kept from task to task."""
    key = hash((vocabulary, pieces))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(vocabulary, pieces)
    return _aligners[key]


def align_documents(documents: DataFrame, vocabulary_file: str, piece_file: str) -> DataFrame:
    """Aligns the tokens of every text of ``documents`` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links and groups, written like
    ``a1,a2|b1;a3|b2,b3`` with decimal ids of A and B.  Further columns hold the
    links for ``count_links``.  The two files are read by the calling program.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()
    check_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, pieces)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last, piece, ends in slices(data, offsets, CHUNK_BYTES):
                piece = piece.tobytes()
                columns, found = own.align([piece[a:b] for a, b in zip(ends, ends[1:])])
                # The chunk's first row carries its pairs.
                entries = pa.StructArray.from_arrays(list(map(pa.array, found.values())), list(found))
                held = pa.ListArray.from_arrays(pa.array([0] + [len(entries)] * (last - first), pa.int32()), entries)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *map(pa.array, columns.values()),
                     pa.array(np.full(last - first, chunk)), held], ["doc_id", *columns, "chunk", "found"])
                chunk += 1

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, places binary, "
             "times binary, chunk long, found array<struct<a: long, b: long, documents: long>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Counts the documents of every linked pair over all of ``aligned``.

    Adds count_sum, the sum of these counts over a document's links, and n_best,
    its links to a token that A's token is linked to in most documents.
    """
    aligned = saved(aligned, "token-links")
    found = aligned.select("chunk", F.posexplode("found").alias("place", "pair")).select("chunk", "place", "pair.*")
    # A token of A has at most as many pairs as B has tokens.
    counts = (found.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
              .withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a"))))
    known = found.drop("documents").join(counts, ["a", "b"]).select(F.col("chunk").alias("asked_by"), "place", "documents", "best")
    rows = aligned.drop("found")
    kept = [c for c in rows.columns if c not in LINK_COLUMNS]

    def run(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        documents, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        place = pairs["place"].to_numpy()
        documents[place], best[place] = pairs["documents"].to_numpy(), pairs["best"].to_numpy()
        n_best, count_sum = [], []
        for own, times in zip(texts["places"], texts["times"]):
            at = np.frombuffer(own.as_py(), np.uint32)
            times = np.frombuffer(times.as_py(), np.uint32).astype(np.int64)
            n_best.append(int(times @ best[at]))
            count_sum.append(int(times @ documents[at]))
        return (texts.select(kept).append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())))

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.groupBy("chunk").cogroup(known.groupBy("asked_by")).applyInArrow(
        run, f"{schema}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligned tokens of all documents, with a digest of the groups to compare
    runs without moving them."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
