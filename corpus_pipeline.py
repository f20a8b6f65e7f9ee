"""Prepare a text corpus for training: five filtering and encoding stages over `documents`.

Each stage is a function of (spark, docs, folder), where `folder` holds the stored tables,
and gets what the stage before it kept. All but the last return documents as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesync.llm import bpe, jobs, language, near_dups, overlap, quality
from pagesync.session import run_dir
from pagesync.sources.tables import read_table, write_and_read


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition and compression rules."""
    return quality.keep_good(docs)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the model learned from the labelled ones."""
    examples = jobs.language_examples(docs)
    model = language.train(examples)
    return language.keep_identified(docs, model, language.least_fits(examples, model))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return near_dups.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the benchmark does not contaminate."""
    return overlap.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, decoded again to prove them lossless."""
    return bpe.encode_texts(docs, jobs.load_encoding())


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark overlap", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored and reread."""
    out = run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read(stage(spark, docs, folder), f"{out}/stage-{number}")
    return docs
