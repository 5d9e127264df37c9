"""The corpus jobs with their production parameters.

Each function takes a session and the folder of landed tables (``documents``,
``pages``, ``benchmark``, ``labels``) and returns the job's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (decontaminate, exact_dedup, language_id, mixing, near_dedup, packing, quality, substring_dedup,
                           token_counts, url_rules, warc)
from courtside.session import new_workspace

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_rules.judge_addresses(table(spark, root, "pages"), url_rules.rule_table(spark, URL_RULES))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources' sizes flattened to their square roots."""
    docs = table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return decontaminate.benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, on shingles of two words."""
    return near_dedup.near_duplicate_groups(table(spark, root, "documents"), shingle_words=2)


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words and tokens."""
    return token_counts.count_tokens(table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language."""
    return language_id.identify_languages(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality."""
    return quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, reads the archives back and describes each record."""
    path = new_workspace(spark, "web-archives")
    pages = table(spark, root, "pages")
    separator = warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return (warc.read_archives(spark, path, separator)
            .select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast(kind).alias("refers_to")))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those in repeated passages and a digest of the rest."""
    return (substring_dedup.repeated_passages(table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256", "spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences and a checksum."""
    return packing.pack_documents(table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
