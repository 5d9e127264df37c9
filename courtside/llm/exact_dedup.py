"""Exact duplicates among documents, compared after white space is normalised.

Documents are grouped by a 128-bit hash of the text together with the text
itself, so equal hashes of different texts stay apart. Copies collapse before
the shuffle; the ids are joined back on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def normalised(text: Column) -> Column:
    """Text with each run of white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    The smallest id of equal texts stays. Null ids come last: one stays only if
    its group has no other id. Rows that repeat an id and its text are all
    marked alike; ``keep_first_copies`` leaves one of them.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("body"))
    content_hash = F.unhex(F.md5("body"))
    # Stored, so that the join below sees its size and can split large groups.
    groups = materialize(
        rows.select("doc_id", "body", content_hash.alias("content_hash"))
        .groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "equal-texts")
    marked = (rows.select("doc_id", content_hash.alias("content_hash"), F.sha2("body", 256).alias("text_sha256"))
              .join(groups, ["content_hash", "text_sha256"], "left"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select(
        F.col("doc_id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct normalised text, all columns
    unchanged: the row with the smallest id, any one of them if that repeats."""
    groups = materialize(duplicate_groups(docs, id_col, text_col), "duplicate-groups")
    stay = groups.where("kept").groupBy(F.col(id_col).alias("stay_id"), F.col("text_sha256").alias("stay_text")).agg(F.count("*").alias("times"))
    digest = F.sha2(normalised(docs[text_col]), 256)

    def those(marked: DataFrame) -> DataFrame:
        return docs.join(marked, docs[id_col].eqNullSafe(marked["stay_id"]) & (digest == marked["stay_text"]), "left_semi")

    stay = materialize(stay, "kept-copies")
    if stay.where("times > 1").isEmpty():
        return those(stay)
    # Rows that repeat an id with its text: take any one of each.
    repeated = those(stay.where("times > 1"))
    one = (repeated.groupBy(F.col(id_col).alias("stay_id"), F.sha2(normalised(F.col(text_col)), 256).alias("stay_text"))
           .agg(F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")).select("row.*"))
    return those(stay.where("times = 1")).unionByName(one)
