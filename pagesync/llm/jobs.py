"""The operators applied to the stored tables of a corpus folder: `documents` (doc_id, text,
lang, source), `labels` (doc_id, quality), `benchmark` (item_id, text), `pages` (page_id, url, html).

Each job takes `(spark, folder)` and returns one row per document or page: what the operator
found, with digests in place of long outputs, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesync.llm import (
    bpe, divergence, language, licenses, near_dups, overlap, pitman_yor, quality, quality_model, sharding, warc,
)
from pagesync.session import run_dir
from pagesync.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def remainder(id_col: str, n: int):
    """CRC-32 of an id's text modulo n, by which documents are held out; a null id counts as
    an empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % n


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in 16 shards of near-equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of exact and near copies of every document."""
    return near_dups.near_duplicate_classes(read_table(spark, folder, "documents"))


def load_encoding(folder: str | None = None) -> bpe.Encoding:
    """The multilingual vocabulary from `folder`, by default the one TOKENIZER_DIR names."""
    return bpe.Encoding(bpe.read_ranks(f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), load_encoding())


def score_with_pitman_yor(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document's text; one document in seven is held out of training."""
    return pitman_yor.score_documents(read_table(spark, folder, "documents"), remainder("doc_id", 7) != 2)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_scores(read_table(spark, folder, "documents"))


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    found = overlap.benchmark_overlap(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))
    return overlap.contamination(found)


def language_examples(docs: DataFrame) -> DataFrame:
    """The documents from which languages are learned: those not held out (two in three)."""
    return docs.where(remainder("doc_id", 3) != 1)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one document in three is held out of training."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.train(language_examples(docs))).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, then list what reading the archives gives back."""
    out = run_dir(spark, "web-archives")
    home = out if "://" in out or out.startswith("file:") else f"file://{out}"
    warc.write_archives(read_table(spark, folder, "pages"), f"{home}/warc").write.parquet(f"{out}/archives")

    def page_id(column):
        return F.when(F.col(column).rlike(r"\d$"), F.regexp_extract(column, r"(-?\d+)$", 1).cast("long"))

    return warc.read_archives(spark.read.parquet(f"{out}/archives")).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).drop("detections")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def score_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document as `labels` marks it; one document in five is held out of training."""
    docs, held_out = read_table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    weights = quality_model.train(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    return quality_model.score_texts(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
