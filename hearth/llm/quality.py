"""Text quality from supervised subword embeddings.

Every word and every byte trigram of a text has a learned vector, found by
hashing.  Their average goes through a softmax over the two classes.  Vectors
and softmax are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled texts.

Scoring folds the softmax into the vectors first: the average of projected
vectors equals the projection of the average, and each feature then costs one
table look-up.  Null and empty texts have no features and get the score that
the classifier gives without evidence; without labelled texts that is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import slices, text_buffers, words

WORD_BUCKETS = 1 << 15
GRAM_BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 6
LEARNING_RATE = 0.5


class Classifier(NamedTuple):
    """Feature vectors, and the weights and bias of both classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def word_features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def gram_features(data: np.ndarray) -> np.ndarray:
    """The feature of the trigram at each byte but the last two."""
    wide = data.astype(np.uint32)
    codes = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77)
             + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    return codes.astype(np.int64) + WORD_BUCKETS


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The features of every text, repeats included."""
    data, offsets = text_buffers(column)
    for first, last, piece, ends in slices(data, offsets):
        found = words(piece, ends)
        own, grams = word_features(found.hashes), gram_features(piece)
        for i in range(last - first):
            yield np.concatenate([own[found.first[i]:found.first[i + 1]], grams[ends[i]:max(ends[i], ends[i + 1] - 2)]])


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Classifier:
    """Gradient descent over texts given as (distinct features, shares)."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (WORD_BUCKETS + GRAM_BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(features), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(features)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            own, shares = features[i]
            hidden = shares @ vectors[own]
            values = hidden @ weights + bias
            error = np.exp(values - values.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Steps are scaled up as each feature holds a small share of a text.
            vectors[own] -= (20 * rate * shares)[:, None] * back
    return Classifier(vectors, weights, bias)


def learn_quality(labelled: DataFrame, max_documents: int = 6_000) -> Classifier:
    """Learns from about ``max_documents`` rows of ``labelled`` (doc_id, text,
    quality), chosen by a hash of their id; fewer rows are all used."""
    labelled = labelled.select("doc_id", "text", "quality").where("quality in (0, 1)")
    share = max_documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, shares = [], []
            for features in text_features(batch.column(1)):
                distinct, counts = np.unique(features, return_counts=True)
                own.append(distinct.astype(np.int32).tobytes())
                shares.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary()), pa.array(shares, pa.binary()),
                                              batch.column(2)], ["doc_id", "own", "shares", "quality"])

    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = labelled.mapInArrow(run, f"doc_id {kind}, own binary, shares binary, quality int").orderBy("doc_id").collect()
    features = [(np.frombuffer(row.own, np.int32), np.frombuffer(row.shares, np.float32)) for row in rows]
    return train(features, np.array([row.quality for row in rows], np.int64))


def score_quality(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """The probability of good quality for every text of ``documents``
    (doc_id, text), as doc_id and score."""
    difference = classifier.weights[:, 1] - classifier.weights[:, 0]
    table = (classifier.vectors @ difference).astype(np.float32)
    bias = float(classifier.bias[1] - classifier.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros(len(batch))
            data, offsets = text_buffers(batch.column(1))
            for first, last, piece, ends in slices(data, offsets):
                found = words(piece, ends)
                by_word = np.concatenate([[0], np.cumsum(table[word_features(found.hashes)], dtype=np.float64)])
                by_gram = np.concatenate([[0], np.cumsum(table[gram_features(piece)], dtype=np.float64)])
                gram_ends = np.maximum(ends[:-1], ends[1:] - 2)
                total = np.diff(by_word[found.first])
                total += np.where(gram_ends > ends[:-1], by_gram[np.minimum(gram_ends, len(by_gram) - 1)]
                                  - by_gram[np.minimum(ends[:-1], len(by_gram) - 1)], 0)
                values[first:last] = total / np.maximum(1, np.diff(found.first) + gram_ends - ends[:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(values + bias, -500, 500))))],
                                             ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones;
    ``held_out`` marks the others, on which accuracy can be measured."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    classifier = learn_quality(documents.where(~held_out).join(labels, "doc_id"))
    return score_quality(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
