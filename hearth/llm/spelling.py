"""Groups of words that are spelt alike, found by finite-state composition.

The words are held as a minimal acceptor: an automaton in which equal endings are
one state.  Composed with a transducer that makes one edit (a letter inserted,
deleted or replaced) and with the acceptor again, it accepts exactly the pairs of
words one edit apart.  A composed state is one state of the acceptor before the
edit, as both words have read the same letters, and two states after it.

The pairs are enumerated by the letters with which they begin.  One edit leaves
either the first or the second half of the shorter word as it is, so every word
is placed with those of about its length that share its first half, and again,
read backwards, with those that share its second half.  Each such part has its own
small acceptor, and a part with very many words is split further.

A word's form is the near word that occurs most often, if it does so many times
as often as the word itself; its root is where the forms lead in the end.  Null
texts have no words.  Memory grows with the longest word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.cells import in_cells, whole_cells
from hearth.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLOT_WORDS = 20_000
LENGTH_BITS = 64


class Acceptor:
    """The minimal acceptor of sorted words.  States are numbered so that every
    arc leads to a smaller number; a word's rank is its place in the order."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.words: list[int] = []
        self.lengths: list[int] = []
        self.known: dict[tuple, int] = {}
        # The states along the last word, which may still get further arcs.
        path: list[list] = [[False]]
        before = ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            self._close(path, before, shared)
            path += [[False] for _ in range(len(word) - shared)]
            path[-1][0] = True
            before = word
        self._close(path, before, 0)
        self.start = self._state(path[0])

    def _close(self, path: list[list], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(path.pop())
            path[-1].append((word[len(path) - 1], state))

    def _state(self, node: list) -> int:
        key = tuple(node)
        if (state := self.known.get(key)) is None:
            state = self.known[key] = len(self.arcs)
            rank, lengths, arcs = int(node[0]), int(node[0]), {}
            for letter, target in node[1:]:
                arcs[letter] = (target, rank)
                rank += self.words[target]
                # One bit for each length of the endings, which wrap around.
                longer = self.lengths[target] << 1
                lengths |= longer & (1 << LENGTH_BITS) - 1 | longer >> LENGTH_BITS
            self.arcs.append(arcs)
            self.final.append(node[0])
            self.words.append(rank)
            self.lengths.append(lengths)
        return state

    def common(self, pairs: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
        """Ranks of the words that end alike, from pairs of states and the ranks
        with which their endings begin."""
        found, arcs, final, lengths = [], self.arcs, self.final, self.lengths
        while pairs:
            one, two, i, j = pairs.pop()
            if final[one] and final[two]:
                found.append((i, j))
            ahead, other = arcs[one], arcs[two]
            if len(other) < len(ahead):
                for letter, (target, rank) in other.items():
                    if (arc := ahead.get(letter)) and lengths[arc[0]] & lengths[target]:
                        pairs.append((arc[0], target, i + arc[1], j + rank))
            else:
                for letter, (target, rank) in ahead.items():
                    if (arc := other.get(letter)) and lengths[arc[0]] & lengths[target]:
                        pairs.append((target, arc[0], i + rank, j + arc[1]))
        return found

    def edited(self, state: int) -> list[tuple[int, int]]:
        """Pairs of endings of a state whose edit is at their first letter."""
        arcs, lengths = list(self.arcs[state].items()), self.lengths
        pairs = []
        for at, (letter, (one, i)) in enumerate(arcs):
            own = lengths[one]
            # Replaced by a later letter.
            for _, (two, j) in arcs[at + 1:]:
                if own & lengths[two]:
                    pairs.append((one, two, i, j))
            # Inserted before an ending that begins otherwise, so that a letter
            # added to a run of its own kind counts once, at the run's end.
            if own & lengths[state]:
                ahead = self.arcs[one]
                for next_letter, (two, j) in arcs:
                    if next_letter != letter and (arc := ahead.get(next_letter)):
                        pairs.append((arc[0], two, i + arc[1], j))
        found = self.common(pairs)
        if self.final[state]:
            found += [(i, 0) for _, (one, i) in arcs if self.final[one]]
        return found

    def near(self) -> np.ndarray:
        """The ranks of all pairs of words one edit apart, one pair in each row."""
        edits = [self.edited(state) for state in range(len(self.arcs))]
        leads = list(map(bool, edits))
        for state, arcs in enumerate(self.arcs):
            leads[state] = leads[state] or any(leads[target] for target, _ in arcs.values())
        found, open_states = [], [(self.start, 0)]
        while open_states:
            state, rank = open_states.pop()
            if leads[state]:
                found += [(rank + i, rank + j) for i, j in edits[state]]
                open_states += [(target, rank + i) for target, i in self.arcs[state].values()]
        return np.array(found, np.int64).reshape(-1, 2)


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs in
    ``documents`` (text), as word and n.  Only A-Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = documents.select(F.explode(runs).alias("word"))
    return (words.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """All pairs of ``words`` (word, n, no word twice) that are one edit apart,
    each in both directions, as word, near and near_n."""
    length = F.char_length("word")
    sizes = F.explode(F.array(length - 1, length)).alias("size")
    half = F.col("size").cast("int") - F.expr("size div 2").cast("int")
    placed = words.select("word", "n", sizes).where("size > 0").select(
        "word", "n", "size", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).withColumn(
        "part", F.xxhash64("size", "backwards", F.when(F.col("backwards"), F.right("word", half))
                           .otherwise(F.left("word", F.expr("size div 2")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in whole_cells(batches, "part"):
            spelt, counts, sizes, backwards = (table[c].to_numpy() for c in ("word", "n", "size", "backwards"))
            found = [(np.zeros(0, np.int64),) * 2]
            for a, b in cells:
                own = [word[::-1] for word in spelt[a:b]] if backwards[a] else spelt[a:b].tolist()
                order = sorted(range(b - a), key=own.__getitem__)
                pairs = Acceptor([own[i] for i in order]).near()
                if len(pairs):
                    size, rows = sizes[a], np.array(order)[pairs] + a
                    # Longer pairs are found with those of their own length, and
                    # pairs that begin alike are found forwards.
                    keep = [min(len(spelt[i]), len(spelt[j])) == size
                            and not (backwards[a] and spelt[i][:size // 2] == spelt[j][:size // 2]) for i, j in rows.tolist()]
                    found.append(tuple(rows[keep].T))
            one, two = map(np.concatenate, zip(*found))
            one, two = np.concatenate([one, two]), np.concatenate([two, one])
            yield pa.RecordBatch.from_arrays([pa.array(spelt[one], pa.string()), pa.array(spelt[two], pa.string()),
                                              pa.array(counts[two])], ["word", "near", "near_n"])

    return (in_cells(placed, "part", "word", slot_words).mapInArrow(run, "word string, near string, near_n long")
            .repartition("word").distinct())


def spelling_groups(words: DataFrame, ratio: int = 10, slot_words: int = SLOT_WORDS) -> DataFrame:
    """Joins ``words`` (word, n) to the word that each is probably meant to be.

    Returns word, n, n_near, form, form_n and root.  The form is the near word of
    largest n, the first in code-point order among equals, if that n is at least
    ``ratio`` (over 1) times the word's own, else null.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = saved(words.select("word", "n"), "spelling-words")
    best = near_words(words, slot_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Each form occurs more often than its word, so the way to the root is short;
    # every step doubles the part of it that is known.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
