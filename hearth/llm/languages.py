"""Languages of a document as a mixture, found by expectation maximisation.

Each language is a distribution over hashed byte trigrams, learned from
labelled texts.  A document is taken as a mixture of them: EM estimates how
much of it each language explains, languages are then dropped one by one while
that raises the likelihood less a penalty per language, and the largest share
that remains names the document.

A null text, or one without letters, is ``und`` with score 0 and an empty
mixture.  So is every text if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import slices, text_buffers

UNDETERMINED = "und"
BUCKETS = 2048
TEXTS_AT_ONCE = 256
EM_STEPS = 8
# Neighbouring trigrams share two bytes, so a text holds about a third as many
# independent observations as trigrams; the penalty allows for that.
PENALTY = 1.5

# Signs, digits and white space other than in names count as one separator.
_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[128:] = np.arange(128, 256)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)


class Profiles(NamedTuple):
    """Trigram probabilities, one row per language."""

    languages: list[str]
    grams: np.ndarray


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed trigram counts of every text, one row each."""
    texts = len(offsets) - 1
    folded = np.concatenate([[32], _FOLDED[data], [32, 32]]).astype(np.uint32)
    codes = (folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77)
             + folded[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    owner = np.repeat(np.arange(texts, dtype=np.int64), np.diff(offsets))
    return np.bincount(owner * BUCKETS + codes[:len(data)], minlength=texts * BUCKETS).reshape(texts, BUCKETS)


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Trigram counts of a column of texts, a bounded number of texts at a time."""
    data, offsets = text_buffers(column)
    for first, last, _, _ in slices(data, offsets):
        for start in range(first, last, TEXTS_AT_ONCE):
            end = min(start + TEXTS_AT_ONCE, last)
            yield start, end, trigram_counts(data[offsets[start]:offsets[end]],
                                             offsets[start:end + 1] - offsets[start])


def learn_profiles(labelled: DataFrame, max_documents: int = 20_000) -> Profiles:
    """Learns from about ``max_documents`` rows of ``labelled`` (doc_id, text,
    lang), chosen by a hash of their id; fewer rows are all used."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    share = max_documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for start, end, counts in text_groups(batch.column(0)):
                for lang in set(langs[start:end]):
                    totals[lang] = totals.get(lang, 0) + counts[langs[start:end] == lang].sum(axis=0)
        for lang, counts in totals.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts[grams])], ["lang", "gram", "n"])

    # At most BUCKETS rows for each language come back.
    rows = (labelled.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect())
    languages = sorted({row.lang for row in rows})
    grams = np.full((len(languages), BUCKETS), 0.5)
    for row in rows:
        grams[languages.index(row.lang), row.gram] += row.n
    return Profiles(languages, (grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def fit(counts: np.ndarray, shares: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM from the given shares: new shares and the log likelihood, per text.
    A language with share 0 stays out."""
    for _ in range(EM_STEPS):
        shares = shares * ((counts / (shares @ grams)) @ grams.T)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-30)
    return shares, np.einsum("ij,ij->i", counts, np.log(shares @ grams))


def mixtures(counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Each text's language shares under the language set that explains it best."""
    counts = counts.astype(np.float32)
    penalty = PENALTY * np.log(counts.sum(axis=1) + 1)
    languages = len(grams)
    shares, likelihood = fit(counts, np.full((len(counts), languages), 1 / languages, np.float32), grams)
    best, best_value = shares, likelihood - penalty * languages
    for size in range(languages - 1, 0, -1):
        least = np.where(shares > 0, shares, np.inf).argmin(axis=1)
        shares = shares.copy()
        shares[np.arange(len(shares)), least] = 0
        shares += (shares.sum(axis=1, keepdims=True) <= 0) * (np.arange(languages) != least[:, None])
        shares, likelihood = fit(counts, shares / shares.sum(axis=1, keepdims=True), grams)
        value = likelihood - penalty * size
        better = value >= best_value
        best = np.where(better[:, None], shares, best)
        best_value = np.where(better, value, best_value)
    return best


def identify_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Languages of every text of ``documents`` (doc_id, text).

    Returns doc_id, lang_pred, score (the share of that language), and the
    whole mixture as languages and shares, largest first.
    """
    names = np.array([*profiles.languages, UNDETERMINED], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(profiles.languages)
            shares = np.zeros((len(batch), len(names)), np.float64)
            shares[~known, -1] = 1
            if known.any():
                for start, end, counts in text_groups(batch.column(1)):
                    own = known[start:end]
                    shares[start:end][own, :-1] = mixtures(counts[own], profiles.grams)
            order = np.argsort(-shares, axis=1, kind="stable")
            ranked = np.take_along_axis(shares, order, axis=1)
            there = (ranked > 0) & known[:, None]
            ends = np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(names[order[:, 0]], pa.string()),
                pa.array(np.where(known, np.minimum(ranked[:, 0], 1), 0.0)),
                pa.ListArray.from_arrays(ends, pa.array(names[order[there]], pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(ranked[there])),
            ], ["doc_id", "lang_pred", "score", "languages", "shares"])

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, "
                                "languages array<string>, shares array<double>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the others, on which accuracy can be measured."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(documents.where(~held_out))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
