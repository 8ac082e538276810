"""Benchmark questions in training texts, also with other numbers and names.

Texts become templates: numbers, names and units are replaced by typed slots,
everything else is kept in lower case.  Windows of eight template words are
hash-joined between documents and benchmark items.  What stood in the slots is
then compared: windows with the item's own values always count.  Others count
unless they hold a value of the item that meets several values of the document
within one occurrence, which new parameters alone do not cause.  A document
leaks an item if it holds at least half of the item's windows.

Which words are names depends on case and on the text before them, and windows
with fewer than three literal words identify no template.  Windows of the plain
words in lower case are therefore joined as well, so exact copies count whatever
they consist of.

Null and empty texts leak nothing.  An item of fewer than eight words has one
window, all of it.  Repeated items and documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import saved
from hearth.llm.words import byte_values, mix, shingles, slices, text_buffers, words

WINDOW = 8
MIN_LITERALS = 3
FILTER_BITS = 22

UNITS = ("mm cm m km g kg mg t l ml s ms min h hours hour minutes minute seconds second days day weeks week "
         "years year miles mile feet foot inches inch pounds pound dollars dollar euros euro cents cent "
         "percent degrees litres litre metres metre meters meter grams gram kilograms kilogram")

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True
_PARTS_WORDS = ~(_IS_LETTER | _IS_DIGIT)
_IS_CAPITAL = np.zeros(256, bool)
_IS_CAPITAL[65:91] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[*b"\n.!?:;|\"*-"]] = True
# Signs between two numbers tell sums from products.
_SIGN_VALUES = np.zeros(256, np.uint64)
_SIGN_VALUES[[*b"+-*/=<>^:%"]] = byte_values(np.frombuffer(b"+-*/=<>^:%", np.uint8))
NUMBER, NAME, UNIT = (np.uint64(v) for v in (11, 12, 13))


class Template(NamedTuple):
    """Template words, what stands in their slots (0: a literal word), the signs
    between each word and the one before it if both are numbers, and the index
    of each text's first word."""

    words: np.ndarray
    values: np.ndarray
    signs: np.ndarray
    first: np.ndarray


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), np.uint8)
    return np.unique(words(data, np.array([0, len(data)])).hashes)


_UNITS = _unit_hashes()


def template(data: np.ndarray, offsets: np.ndarray) -> Template:
    """The texts of a slice with numbers, names and units as typed slots."""
    found = words(data, offsets, _PARTS_WORDS)
    if not len(found.hashes):
        return Template(found.hashes, found.hashes.astype(np.int64), found.hashes, found.first)
    before = np.concatenate([[0], found.ends[:-1]])
    opens = np.zeros(len(found.starts), bool)
    opens[found.first[:-1][np.diff(found.first) > 0]] = True
    number = np.diff(np.concatenate([[0], np.cumsum(_IS_DIGIT[data], dtype=np.int32)])[
        np.stack([found.starts, found.ends])], axis=0)[0] == found.ends - found.starts
    after_number = np.concatenate([[False], number[:-1]]) & ~opens
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data], dtype=np.int32)])
    name = _IS_CAPITAL[data[found.starts]] & ~opens & (stops[found.starts] == stops[before])
    unit = np.zeros(len(number), bool)
    places = np.flatnonzero(after_number & ~number)
    unit[places] = np.isin(found.hashes[places], _UNITS)
    # The digits after a decimal point or thousands separator go with the number.
    joined = number & after_number & (found.starts == before + 1) & np.isin(data[before], (44, 46))
    kinds = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, found.hashes)))
    values = np.where(number | unit | name, found.hashes.astype(np.int64) | 1, 0)
    signs = np.zeros(len(number), np.uint64)
    places = np.flatnonzero(number & after_number)
    if len(places):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGN_VALUES[data])])
        between = sums[found.starts[places]] - sums[before[places]]
        signs[places] = np.where(between > 0, mix(between + found.hashes[places]), np.uint64(0))
    if joined.any():
        for place in np.flatnonzero(joined):
            owner = place - 1
            while joined[owner]:
                owner -= 1
            values[owner] = (int(values[owner]) * 31 + int(values[place]) & (1 << 62) - 1) | 1
        kept = np.concatenate([[0], np.cumsum(~joined)])
        return Template(kinds[~joined], values[~joined], signs[~joined], kept[found.first])
    return Template(kinds, values, signs, found.first)


def windows(own: Template, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the template window and of the plain window at each template
    word, which windows lie within one text, and which hold enough literal words
    for a template."""
    hashes = shingles(own.words, size)
    signs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own.signs)])
    plain = mix(shingles(np.where(own.values == 0, own.words | np.uint64(1), own.values.view(np.uint64)), size)
                + signs[size:] - signs[1:len(hashes) + 1])
    literals = np.concatenate([[0], np.cumsum(own.values == 0)])
    enough = literals[size:] - literals[:len(hashes)] >= MIN_LITERALS
    inside = np.zeros(len(own.words) + 1, np.int32)
    np.add.at(inside, own.first[:-1], 1)
    np.add.at(inside, np.maximum(own.first[1:] - size + 1, own.first[:-1]), -1)
    return hashes, plain, np.cumsum(inside)[:len(hashes)] > 0, enough


def template_windows(texts: DataFrame, key: str, sizes: list[int], present: np.ndarray | None = None) -> DataFrame:
    """The template and plain windows of ``texts`` (key, text) of each given
    size, with the place and the slot values of each; plain windows have no
    slots.  ``templated`` tells whether a template window stands at the place.
    ``present`` is a bit table by leading hash bits; windows that it lacks are
    left out.  Without it the texts are benchmark items, and each gives windows
    of its own size only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last, piece, ends in slices(data, offsets):
                own = template(piece, ends)
                lengths = np.diff(own.first)
                for size in sizes:
                    near, plain, inside, enough = windows(own, size)
                    for hashes, good, slotted in ((near, inside & enough, size), (plain, inside, 0)):
                        if present is not None:
                            good = good & present[hashes >> np.uint64(64 - FILTER_BITS)]
                        at = np.flatnonzero(good)
                        owner = np.searchsorted(own.first, at, side="right") - 1
                        if present is None:
                            fits = np.minimum(lengths[owner], WINDOW) == size
                            at, owner = at[fits], owner[fits]
                        elif not slotted and len(at):
                            # Where a plain window stands does not matter, so one of each will do.
                            order = np.lexsort((hashes[at], owner))
                            at, owner = at[order], owner[order]
                            fresh = np.concatenate([[True], (np.diff(owner) > 0) | (hashes[at[1:]] != hashes[at[:-1]])])
                            at, owner = at[fresh], owner[fresh]
                        for part in range(0, len(at), 50_000):
                            some, whose = at[part:part + 50_000], owner[part:part + 50_000]
                            slots = own.values[some[:, None] + np.arange(slotted)].ravel()
                            yield pa.RecordBatch.from_arrays([
                                batch.column(0).take(pa.array(whose + first)),
                                pa.array(hashes[some].view(np.int64)),
                                pa.array((some - own.first[whose]).astype(np.int32)),
                                pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * np.int32(slotted), slots),
                                pa.array(np.full(len(some), size, np.int32)), pa.array(enough[some]),
                            ], [key, "window", "place", "slots", "size", "templated"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(
        run, f"{key} {kind}, window long, place int, slots array<long>, size int, templated boolean")


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Which ``documents`` (doc_id, text) hold which items of ``benchmark``
    (item_id, text).

    Returns doc_id, item_id, n_windows (of the item's windows, how many the
    document has), coverage (their share) and reworded, true if values in
    slots differ from the item's.  The share is that of the windows that can be
    templates or that of all plain ones, whichever is larger.
    """
    sizes = list(range(1, WINDOW + 1))
    items = saved(template_windows(benchmark, "item_id", sizes), "benchmark-windows")
    # A table of fixed size tells most windows of the documents apart early.
    present = np.zeros(1 << FILTER_BITS, bool)
    bits = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit"),
                        "size").distinct().collect()
    present[[row.bit for row in bits]] = True
    used = sorted({row.size for row in bits}) or [WINDOW]

    totals = (items.groupBy("item_id", "place").agg(F.max("templated").alias("templated"))
              .groupBy("item_id").agg(F.count("*").alias("places"), F.count_if("templated").alias("templates")))
    met = (template_windows(documents, "doc_id", used, present).select("doc_id", "window", "place", "slots")
           .join(items.select("item_id", "window", "templated", F.col("place").alias("item_place"),
                              F.col("slots").alias("item_slots")), "window")
           .withColumn("shift", F.col("place") - F.col("item_place")))
    occurrence = ["doc_id", "item_id", "shift"]
    conflicts = (met.where(F.exists("item_slots", lambda v: v != 0))
                 .select(*occurrence, F.inline(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))))
                 .where("theirs != 0").groupBy(*occurrence, "theirs")
                 .agg(F.min("ours").alias("low"), F.max("ours").alias("high"))
                 .where("low != high").groupBy(*occurrence).agg(F.collect_list("theirs").alias("unsteady")))
    return (met.join(conflicts, occurrence, "left")
            .where((F.col("slots") == F.col("item_slots")) | F.col("unsteady").isNull()
                   | ~F.arrays_overlap("item_slots", "unsteady"))
            .groupBy("doc_id", "item_id", "item_place")
            .agg(F.max(F.size("item_slots") == 0).alias("plain"), F.max("templated").alias("templated"),
                 F.max(F.col("slots") != F.col("item_slots")).alias("reworded"))
            .groupBy("doc_id", "item_id")
            .agg(F.count_if("plain").alias("n_plain"), F.count_if("templated").alias("n_templated"),
                 F.max("reworded").alias("reworded"))
            .join(totals, "item_id")
            .withColumn("best", F.greatest(
                F.struct((F.col("n_plain") / F.col("places")).alias("coverage"), F.col("n_plain").alias("n_windows")),
                F.struct(F.when(F.col("templates") > 0, F.col("n_templated") / F.col("templates")).otherwise(0.0)
                         .alias("coverage"), F.col("n_templated").alias("n_windows"))))
            .select("doc_id", "item_id", "best.n_windows", "best.coverage", "reworded")
            .where(F.col("coverage") >= min_coverage))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with new parameters."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
