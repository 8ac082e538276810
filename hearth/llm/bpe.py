"""Byte-pair encoding of whole texts by prefix-sharing trie traversal.

The last token of a prefix's encoding is the only state needed to extend it:
token ``t`` ends the encoding of a prefix exactly when the prefix without ``t``
ends in a token that ``t`` never merges with.  Encoding a word therefore means
finding that one last token for each of its prefixes, and words that begin
alike share those states.  New words of a batch are taken in sorted order,
which is a depth-first walk of their trie: the states of the common prefix stay
on a stack and only new branches are computed.

Null texts count as empty and give no tokens.  Texts of any length are encoded
whole.  Memory holds one slice of texts and a bounded table of known words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split rule of byte-level vocabularies: contractions, letters, digits,
# other signs (each with one leading space), and white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 600_000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level vocabulary file's merges."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        alphabet = byte_alphabet()
        tokens = spec["model"]["vocab"]
        as_bytes = {token: bytes(alphabet[c] for c in token)
                    for token in tokens if all(c in alphabet for c in token)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {tokens[t]: b for t, b in as_bytes.items()}
        self.bytes_of.update({i: t.encode() for t, i in special.items()})
        self.id_of = {b: tokens[t] for t, b in as_bytes.items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merge_rank = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {tokens[a + b]: (tokens[a], tokens[b]) for a, b in merges}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.space_run = re.compile(r"\s ").search
        self.words = regex.compile(WORD_PATTERN).findall
        self.special = {t: np.int32(i).tobytes() for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")").split if special else None
        # Finds every token that ends at each byte of a word, longest first.
        self.endings = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            if self.is_whole(i):
                self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens standing at one edge of ``token`` while it is merged
        together, innermost first, each with the rank of the merge that ends it."""
        if (known := self.edges[side].get(token)) is not None:
            return known
        edge, whole, ends = [], token, NEVER
        while True:
            edge.append((token, ends))
            if token not in self.parts:
                break
            pair = self.parts[token]
            ends, token = self.merge_rank[pair], pair[side]
        self.edges[side][whole] = edge[::-1]
        return self.edges[side][whole]

    def first_crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two adjacent tokens, if any."""
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.merge_rank.get((a, b), NEVER)
            # Of equal merges the leftmost goes first.
            if rank < a_ends and rank <= b_ends and rank < NEVER:
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def is_whole(self, token: int) -> bool:
        """Whether a token's own bytes encode to just that token."""
        if token not in self.whole:
            pair = self.parts.get(token)
            self.whole[token] = pair is None or (
                self.is_whole(pair[0]) and self.is_whole(pair[1]) and self.first_crossing(*pair) == pair)
        return self.whole[token]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether two adjacent tokens stay as they are."""
        if len(self.compatible) >= KNOWN_WORDS:
            self.compatible.clear()
        known = self.compatible[pair] = self.first_crossing(*pair) is None
        return known

    def learn(self, new: set[str]) -> None:
        """Encodes words not seen before, sharing the work of common prefixes."""
        last, size, before = [-1], [0], ""
        compatible = self.compatible
        for word, text in sorted((w.encode().decode("latin-1"), w) for w in new):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:], size[shared + 1:]
            done = shared
            for end, (token, length) in self.endings.iter(word):
                if end < done:
                    continue
                start = end + 1 - length
                if start:
                    pair = (last[start], token)
                    fits = compatible.get(pair)
                    if not (self.fits(pair) if fits is None else fits):
                        continue
                last.append(token)
                size.append(length)
                done = end + 1
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= size[end]
            self.known[text] = array("i", ids[::-1]).tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        for table in (self.known, self.chunks):
            if len(table) > KNOWN_WORDS:
                table.clear()
        # A space after another character always begins a word, so such texts
        # are cut at their spaces first and equal chunks are split only once.
        pieces, chunks, words = [], set(), set()
        for text in texts:
            own = []
            for i, part in enumerate(self.split_special(text) if self.split_special else [text]):
                if i % 2:
                    own.append((self.special, [part]))
                    continue
                first, rest = part, []
                if not self.space_run(part):
                    first, *rest = part.split(" ")
                found = self.words(first)
                words.update(found)
                chunks.update(rest)
                own += [(self.known, found), (self.chunks, rest)]
            pieces.append(own)
        cut = {chunk: self.words(" " + chunk) for chunk in chunks.difference(self.chunks)}
        words.update(*cut.values())
        self.learn(words.difference(self.known))
        for chunk, found in cut.items():
            self.chunks[chunk] = b"".join([self.known[word] for word in found])
        return [np.frombuffer(b"".join([b"".join(map(table.__getitem__, keys)) for table, keys in own]), np.int32)
                for own in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[int, TrieEncoder] = {}


def encoder(vocabulary: str) -> TrieEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TrieEncoder(vocabulary)
    return _encoders[key]


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encodes the texts of ``documents`` (doc_id, text) and decodes them again.

    Returns doc_id, token_ids and decoded.  The vocabulary file is read once,
    by the calling program.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = own.encode([t or "" for t in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    pa.array(map(own.decode, ids), pa.string()),
                ], ["doc_id", "token_ids", "decoded"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the
    decoded texts, to compare tokenised corpora without moving them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(documents, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
