"""Prepares a document table for language-model training, stage by stage.

Every stage takes what its predecessor kept.  ``run`` writes each stage's result
as Parquet to the shared storage and reads it back for the next, so a lost
executor costs at most one stage.  Rows without a doc_id are left out by the
first stage, as no later result could name them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.bpe import encode_documents
from hearth.llm.languages import UNDETERMINED, identify_languages, learn_profiles
from hearth.llm.near_copies import near_copy_groups
from hearth.llm.personal_data import redact
from hearth.llm.storage import saved
from hearth.llm.templates import find_leaks


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts and texts
    without letters."""
    found = identify_languages(docs, learn_profiles(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group that shares 80 % of its five-word
    shingles.  Of rows that repeat both doc_id and text, the first by their other
    columns stays."""
    groups = near_copy_groups(docs)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    repeats = Window.partitionBy("doc_id", "text").orderBy(*docs.columns)
    return kept.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also a reworded one."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, and the texts they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
