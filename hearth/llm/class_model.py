"""Text probabilities from a Brown class-based word model.

Exchange clustering assigns the most frequent words to classes so that the
classes of neighbouring words predict each other best.  Every other training
word then joins the class that suits its own neighbours best, however many words
there are; the end of a text is a class by itself, and words that training lacks
count as one more word of the class with most words.  A word's probability is
that of its class after the previous word's class, times its own within the
class, both smoothed, so that all words and one unknown one add up to 1.

Every word of the corpus is counted.  Documents are tokenised once, in chunks
that each list their distinct words; words then travel as one entry per chunk,
packed by hash range, to be counted and back.  Null and empty texts consist of
their end alone.  Without training texts every word counts as unknown.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import saved
from hearth.llm.words import slices, text_buffers, words

CHUNK_BYTES = 4 << 20
RANGE_ENTRIES = 1 << 20
# A word has several classes around it, so ranges are cut finer to count those.
NEIGHBOUR_RANGES = 4
CLASSES = 64
CLUSTERED_WORDS = 1000
EXCHANGE_ROUNDS = 8


class Start(NamedTuple):
    """Hashes of the most frequent words in order, the class of each, and how
    well each class suits neighbours: a row for each class before and after."""

    words: np.ndarray
    classes: np.ndarray
    affinity: np.ndarray


class Model(NamedTuple):
    """Counts of the training texts and the class model over them.  The last
    class is the end; ``unknown`` is that of words which training lacks."""

    tokens: int
    distinct: int
    ends: int
    unknown: int
    transitions: np.ndarray
    sizes: np.ndarray
    members: np.ndarray


def tokenised(documents: DataFrame, training: Column) -> DataFrame:
    """Chunks of ``documents`` (doc_id, text): their distinct words, how often
    each stands in training texts, and every text as indices into them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            learns = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, last, piece, ends in slices(data, offsets, CHUNK_BYTES):
                hashes, counts = [], []
                for _, _, part, part_ends in slices(piece, ends):
                    found = words(part, part_ends)
                    hashes.append(found.hashes)
                    counts.append(np.diff(found.first))
                lengths = np.concatenate(counts)
                distinct, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
                trained = np.bincount(tokens[np.repeat(learns[first:last], lengths)], minlength=len(distinct))
                yield pa.RecordBatch.from_arrays([
                    pa.array([int.from_bytes(os.urandom(8)) >> 1]), pa.array([len(distinct)]),
                    pa.ListArray.from_arrays(np.array([0, last - first], np.int32), batch.column(0).slice(first, last - first)),
                    *(pa.array([column.tobytes()], pa.binary()) for column in (
                        learns[first:last], lengths, distinct, trained, tokens.astype(np.int32))),
                ], ["chunk", "n_distinct", "doc_ids", "learns", "lengths", "words", "counts", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", training).mapInArrow(
        run, f"chunk long, n_distinct long, doc_ids array<{kind}>, learns binary, lengths binary, "
             "words binary, counts binary, tokens binary")


def range_pieces(hashes: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """The hash ranges that sorted ``hashes`` fall into: (range, first, last
    exclusive).  Without hashes, range 0 has an empty piece."""
    owners = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(owners[1:] != owners[:-1]) + 1).tolist(), len(hashes)]
    return [(int(owners[a]) if a < b else 0, a, b) for a, b in zip(cuts, cuts[1:])]


def counted(chunks: DataFrame, ranges: int) -> DataFrame:
    """Training counts of every chunk's words, in pieces by hash range, and for
    each range (chunk -1) its tokens, distinct words and most frequent words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, hashes, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.int64)
                pieces = range_pieces(hashes, ranges)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _, _ in pieces], pa.int32()), pa.array([chunk] * len(pieces)),
                    pa.array([hashes[a:b].tobytes() for _, a, b in pieces], pa.binary()),
                    pa.array([counts[a:b].tobytes() for _, a, b in pieces], pa.binary())],
                    ["range", "chunk", "words", "counts"])

    def count(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
        distinct, places = np.unique(np.concatenate(pieces), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()])
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        top = np.lexsort((distinct, -totals))[:CLUSTERED_WORDS]
        top = top[totals[top] > 0]
        ends = np.cumsum([0, *map(len, pieces)])
        known = [totals[places[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
        size = len(pieces) + 1
        return pa.table({
            "range": pa.array([table.column("range")[0].as_py()] * size, pa.int32()),
            "chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int64()),
            "known": pa.array([*known, None], pa.binary()),
            "tokens": pa.array([0] * (size - 1) + [int(totals.sum())], pa.int64()),
            "distinct": pa.array([0] * (size - 1) + [int((totals > 0).sum())], pa.int64()),
            "top": pa.array([None] * (size - 1) + [distinct[top].view(np.int64).tolist()], pa.list_(pa.int64())),
            "top_counts": pa.array([None] * (size - 1) + [totals[top].tolist()], pa.list_(pa.int64())),
        })

    return (chunks.select("chunk", "words", "counts").mapInArrow(split, "range int, chunk long, words binary, counts binary")
            .groupBy("range").applyInArrow(count, "range int, chunk long, known binary, tokens long, distinct long, "
                                                  "top array<long>, top_counts array<long>"))


def word_kinds(own: np.ndarray, clustered: np.ndarray) -> np.ndarray:
    """Index of each word among the clustered ones, or their number for others."""
    if not len(clustered):
        return np.zeros(len(own), np.int64)
    places = np.minimum(np.searchsorted(clustered, own), len(clustered) - 1)
    return np.where(clustered[places] == own, places, len(clustered))


def text_steps(kinds: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an end after each text, and each one's
    predecessor; a text begins after an end."""
    ends = np.cumsum(lengths + 1) - 1
    steps = np.empty(len(kinds) + len(lengths), kinds.dtype)
    inner = np.ones(len(steps), bool)
    inner[ends] = False
    steps[inner], steps[ends] = kinds, end
    before = np.roll(steps, 1)
    before[:1] = end
    return before, steps


def pair_counts(chunks: DataFrame, clustered: np.ndarray) -> np.ndarray:
    """How often each clustered word, other word or end follows another in the
    training texts."""
    size = len(clustered) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for learns, lengths, own, tokens in zip(*(batch.column(i).to_pylist() for i in range(4))):
                learns, lengths = np.frombuffer(learns, bool), np.frombuffer(lengths, np.int64)
                kinds = word_kinds(np.frombuffer(own, np.uint64), clustered)[np.frombuffer(tokens, np.int32)]
                before, after = text_steps(kinds, lengths, size - 1)
                pairs += np.bincount((before * size + after)[np.repeat(learns, lengths + 1)], minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    # At most one row for each pair of the clustered words comes back.
    rows = (chunks.select("learns", "lengths", "words", "tokens").mapInArrow(run, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.zeros(size * size)
    matrix[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return matrix.reshape(size, size)


def x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Moves each word to the class that raises the likelihood of the class
    sequence most, until none moves.  The last two entries stay by themselves."""
    count = len(pairs) - 2
    own = np.concatenate([np.arange(count) % classes, [classes, classes + 1]])
    size = classes + 2
    table = np.zeros((size, size))
    np.add.at(table, (own[:, None], own[None, :]), pairs)
    rows, columns = pairs.sum(axis=1), pairs.sum(axis=0)
    for _ in range(EXCHANGE_ROUNDS):
        moved = False
        for word in range(count):
            old, itself = own[word], pairs[word, word]
            after = np.bincount(own, pairs[word], size)
            before = np.bincount(own, pairs[:, word], size)
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            now = x_log_x(table)
            by_row, by_column = x_log_x(table + after) - now, x_log_x(table + before[:, None]) - now
            both = x_log_x(np.diag(table) + after + before + itself) - np.diag(now)
            gain = by_row.sum(axis=1) + by_column.sum(axis=0) - np.diag(by_row) - np.diag(by_column) + both
            for margin, more in ((table.sum(axis=1), rows[word]), (table.sum(axis=0), columns[word])):
                gain -= x_log_x(margin + more) - x_log_x(margin)
            new = int(gain[:classes].argmax())
            new = new if gain[new] > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            own[word] = new
            moved |= new != old
        if not moved:
            break
    return own


def smoothed(table: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each class after each other one, and of each by itself.
    Unseen transitions follow how common a class is; empty classes get nothing."""
    share = (table.sum(axis=0) + 0.5) * (members > 0)
    share /= share.sum()
    return (table + len(table) * share) / (table.sum(axis=1, keepdims=True) + len(table)), share


def cluster_frequent(chunks: DataFrame, lookups: DataFrame) -> Start:
    """Clusters the most frequent words, with all others as one class."""
    top = (lookups.where("chunk = -1").select(F.inline(F.arrays_zip("top", "top_counts")))
           .orderBy(F.desc("top_counts"), "top").limit(CLUSTERED_WORDS).collect())
    clustered = np.array(sorted(row.top & (1 << 64) - 1 for row in top), np.uint64)
    pairs = pair_counts(chunks, clustered)
    classes = exchange_classes(pairs)
    table = np.zeros((CLASSES + 2, CLASSES + 2))
    np.add.at(table, (classes[:, None], classes[None, :]), pairs)
    members = np.bincount(classes, minlength=len(table))
    chances, share = smoothed(table, members)
    gains = np.log(np.maximum(chances, 1e-300) / np.maximum(share, 1e-300))
    # The last row is for the class itself: words seen rarely lean to common classes.
    affinity = np.concatenate([gains, gains.T, np.log(np.maximum(share, 1e-300))[None]])[:, :CLASSES]
    affinity[:, members[:CLASSES] == 0] = -1e9
    return Start(clustered, classes, affinity)


def classified(chunks: DataFrame, ranges: int, start: Start) -> DataFrame:
    """Classes of every chunk's words, in pieces by hash range, and for each range
    (chunk -1) how many words each class has.  Words that training lacks have
    the class CLASSES."""
    size = CLASSES + 2
    classes = start.classes.astype(np.int32)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                chunk, learns, lengths, own, tokens = (value.as_py() for value in row)
                learns, lengths = np.frombuffer(learns, bool), np.frombuffer(lengths, np.int64)
                own, tokens = np.frombuffer(own, np.uint64), np.frombuffer(tokens, np.int32)
                before, steps = text_steps(classes[word_kinds(own, start.words)][tokens], lengths, size - 1)
                inner = np.ones(len(steps), bool)
                inner[np.cumsum(lengths + 1) - 1] = False
                taught = np.repeat(learns, lengths)
                # A chunk's words and the classes around them make one number each.
                word = tokens[taught].astype(np.int32 if len(own) * 2 * size < 1 << 31 else np.int64) * (2 * size)
                keys = np.concatenate([word + before[inner][taught],
                                       word + size + np.append(steps[1:], steps.dtype.type(size - 1))[inner][taught]])
                del before, steps, inner, taught, word
                keys, counts = np.unique(keys, return_counts=True)
                pieces = range_pieces(own, ranges)
                cuts = np.searchsorted(keys, [a * 2 * size for _, a, _ in pieces] + [len(own) * 2 * size])
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _, _ in pieces], pa.int32()), pa.array([chunk] * len(pieces)),
                    pa.array([own[a:b].tobytes() for _, a, b in pieces], pa.binary()),
                    # Steps from key to key are small numbers, which compress well.
                    pa.array([np.diff(keys[i:j], prepend=a * 2 * size).astype(np.int32).tobytes()
                              for (_, a, _), i, j in zip(pieces, cuts, cuts[1:])], pa.binary()),
                    pa.array([counts[i:j].astype(np.int32).tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                    ["range", "chunk", "words", "keys", "counts"])

    def place(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(w, np.uint64) for w in table.column("words").to_pylist()]
        distinct, places = np.unique(np.concatenate(pieces), return_inverse=True)
        ends = np.cumsum([0, *map(len, pieces)])
        owners, sides = [], []
        for first, steps in zip(ends, table.column("keys").to_pylist()):
            word, side = np.divmod(np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64), 2 * size)
            owners.append(places[first + word].astype(np.int32))
            sides.append(side.astype(np.uint8))
        owners, sides = np.concatenate(owners), np.concatenate(sides)
        counts = np.concatenate([np.frombuffer(c, np.int32) for c in table.column("counts").to_pylist()])
        order = np.argsort(owners, kind="stable")
        owners, sides, counts = owners[order], sides[order], counts[order]
        found = np.full(len(distinct), CLASSES, np.uint8)
        for first in range(0, len(distinct), 1 << 14):
            last = min(first + (1 << 14), len(distinct))
            i, j = np.searchsorted(owners, [first, last])
            near = np.bincount((owners[i:j].astype(np.int64) - first) * (2 * size) + sides[i:j], counts[i:j],
                               (last - first) * 2 * size).reshape(-1, 2 * size)
            best = (near @ start.affinity[:-1] + start.affinity[-1]).argmax(axis=1)
            found[first:last] = np.where(near.any(axis=1), best, CLASSES)
        kinds = word_kinds(distinct, start.words)
        frequent = kinds < len(start.words)
        found[frequent] = start.classes[kinds[frequent]]
        return pa.table({
            "range": pa.array([table.column("range")[0].as_py()] * (len(pieces) + 1), pa.int32()),
            "chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int64()),
            "classes": pa.array([*(found[places[a:b]].tobytes() for a, b in zip(ends, ends[1:])), None], pa.binary()),
            "members": pa.array([None] * len(pieces) + [np.bincount(found, minlength=CLASSES + 1)[:CLASSES].tolist()],
                                pa.list_(pa.int64())),
        })

    return (chunks.select("chunk", "learns", "lengths", "words", "tokens")
            .mapInArrow(split, "range int, chunk long, words binary, keys binary, counts binary")
            .groupBy("range").applyInArrow(place, "range int, chunk long, classes binary, members array<long>"))


def by_chunk(pieces: DataFrame, column: str) -> DataFrame:
    """The pieces of every chunk in the order of their hash ranges."""
    return (pieces.where("chunk >= 0").groupBy("chunk")
            .agg(F.sort_array(F.collect_list(F.struct("range", column))).alias("pieces"))
            .select("chunk", F.col(f"pieces.{column}").alias(column)))


def class_steps(classes: list[bytes], tokens: np.ndarray, lengths: np.ndarray, unknown: int) -> tuple[np.ndarray, ...]:
    """The class of each of a chunk's words, and those of all steps and their predecessors."""
    kinds = np.frombuffer(b"".join(classes), np.uint8).astype(np.int64)
    kinds = np.where(kinds == CLASSES, unknown, kinds)
    return kinds, *text_steps(kinds[tokens], lengths, CLASSES)


def learn_model(chunks: DataFrame, lookups: DataFrame, classes: DataFrame) -> Model:
    """Estimates the class transitions of the training texts."""
    sums = lookups.where("chunk = -1").agg(F.sum("tokens"), F.sum("distinct")).first()
    size = CLASSES + 1
    members = np.zeros(size, np.int64)
    for row in (classes.where("chunk = -1").select(F.posexplode("members").alias("class", "n"))
                .groupBy("class").agg(F.sum("n").alias("n")).collect()):
        members[row["class"]] = row.n
    unknown = int(members.argmax())
    members[unknown] += 1
    members[-1] = 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for learns, lengths, tokens, own in zip(*(batch.column(i).to_pylist() for i in range(4))):
                lengths = np.frombuffer(lengths, np.int64)
                _, before, after = class_steps(own, np.frombuffer(tokens, np.int32), lengths, unknown)
                taught = np.repeat(np.frombuffer(learns, bool), lengths + 1)
                pairs += np.bincount((before * size + after)[taught], minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    table = np.zeros(size * size)
    for row in (chunks.select("chunk", "learns", "lengths", "tokens").join(by_chunk(classes, "classes"), "chunk")
                .select("learns", "lengths", "tokens", "classes").mapInArrow(run, "pair long, n long")
                .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        table[row.pair] = row.n
    table = table.reshape(size, size)
    ends = int(table[:, -1].sum())
    return Model((sums[0] or 0) + ends, (sums[1] or 0) + (ends > 0), ends, unknown,
                 np.log10(np.maximum(smoothed(table, members)[0], 1e-300)), table.sum(axis=0), members)


def score_chunks(chunks: DataFrame, lookups: DataFrame, classes: DataFrame, model: Model) -> DataFrame:
    """Both log probabilities of every text, with its numbers of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = model.tokens + 0.5 * (model.distinct + 1)
        within = np.log10(model.sizes + 0.5 * np.maximum(model.members, 1))
        for batch in batches:
            for doc_ids, lengths, tokens, known, own in zip(*(batch.column(i) for i in range(5))):
                lengths = np.frombuffer(lengths.as_py(), np.int64)
                counts = np.frombuffer(b"".join(known.as_py()), np.int64)
                tokens = np.frombuffer(tokens.as_py(), np.int32)
                end = len(model.transitions) - 1
                kinds, before, after = class_steps(own.as_py(), tokens, lengths, model.unknown)
                is_end = np.zeros(len(after), bool)
                ends = np.cumsum(lengths + 1)
                is_end[ends - 1] = True

                def by_text(words_: np.ndarray, end_: float) -> np.ndarray:
                    steps = np.full(len(after), end_, np.float64)
                    steps[~is_end] = words_[tokens]
                    return np.add.reduceat(steps, ends - lengths - 1)

                base = by_text(np.log10((counts + 0.5) / rest), np.log10((model.ends + 0.5) / rest))
                emitted = by_text(np.log10(counts + 0.5) - within[kinds], np.log10(model.ends + 0.5) - within[end])
                moves = np.add.reduceat(model.transitions[before, after], ends - lengths - 1)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(lengths + 1),
                    pa.array(by_text(counts > 0, model.ends > 0).astype(np.int64)),
                    pa.array(base), pa.array(emitted + moves)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return (chunks.select("chunk", "doc_ids", "lengths", "tokens")
            .join(by_chunk(lookups, "known"), "chunk").join(by_chunk(classes, "classes"), "chunk")
            .select("doc_ids", "lengths", "tokens", "known", "classes")
            .mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Scores every text of ``documents`` (doc_id, text) with a model learned
    from those for which ``training`` holds.

    Returns doc_id, n_tokens (the end counts as one), n_known (of them, how many
    training has), train_tokens, base_score (log10 probability by smoothed word
    counts alone) and score (by the class model).
    """
    chunks = saved(tokenised(documents, training), "class-model-chunks")
    entries = chunks.agg(F.sum("n_distinct")).first()[0] or 0
    ranges = entries // RANGE_ENTRIES + 1
    lookups = saved(counted(chunks, ranges), "class-model-counts")
    classes = saved(classified(chunks, ranges * NEIGHBOUR_RANGES, cluster_frequent(chunks, lookups)), "class-model-classes")
    model = learn_model(chunks, lookups, classes)
    return score_chunks(chunks, lookups, classes, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them;
    ``held_out`` marks the others, on which models can be compared."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
