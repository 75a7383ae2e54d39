"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder), where the folder holds the tables, works on all rows that the
stage before kept, and returns rows with the same columns; the last one returns packed token pieces.
Write a stage's result before calling the next stage: that deletes what the stage before stored on its
way, so that disk use does not add up over the stages.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import contamination, language, near_duplicates, packing, surrogates
from landfall.llm.frames import drop_stored, stored, stored_folders
from landfall.llm.tokens import default_tokenizer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_of_last_stage: list[str] = []


def _stage(work: Stage) -> Stage:
    """Drop the last stage's intermediate results, unless the documents still read them, then do the work."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        read = {name for path in docs.inputFiles() for name in path.split("/")}
        drop_stored(spark, [f for f in _of_last_stage if f.rpartition("/")[2] not in read])
        before = set(stored_folders()) - set(_of_last_stage)
        result = work(spark, docs, folder)
        _of_last_stage[:] = [f for f in stored_folders() if f not in before]
        return result

    return run_stage


@_stage
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language.with_known_language(docs, language.learn_languages(docs.where(~language.held_out())))


@_stage
def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@_stage
def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return contamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


@_stage
def private_data_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.with_surrogates(docs, spark.conf.get("landfall.surrogates.secret", None) or secrets.token_hex(32))


@_stage
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens."""
    return packing.packed_tokens(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark passages", clean_of_benchmarks),
    ("personal data", private_data_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written once and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
