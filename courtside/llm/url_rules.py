"""Allow and block lists for web addresses.

A rule such as ``example.net/en/`` names a host and the start of a path. It fits
that host and all its subdomains. An address is expanded into every pair of host
suffix and path prefix that some rule could equal; these expressions meet the
rules in an equi-join on a short prefix of their SHA-256 digests, the full
digests confirm the match, and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import materialize

PREFIX_HEX = 8  # hexadecimal digits of the digest that the join compares first
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty when it is
    null or has no ``://``."""
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as (``host/path``, ``allow`` or ``block``) pairs."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def judge_addresses(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
                    url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, deciding ``rule`` (null: none
    fits) and ``verdict`` (the rule's, else ``default``).

    Among fitting rules the longest text wins, then the longer host; of two
    equal rules that disagree, ``block`` wins. Repeated pages are each judged;
    other columns of ``pages`` are ignored. A rule without ``/`` is taken to end
    in one; null rules are ignored. An address with an empty path fits no rule,
    since every rule's path begins with ``/``.
    """
    full = F.when(F.col("rule").contains("/"), F.col("rule")).otherwise(F.concat("rule", F.lit("/")))
    host_length = F.instr(full, "/") - 1
    listed = materialize(
        rules.where(F.col("rule").isNotNull())
        .select("rule", "verdict", F.sha2(full, 256).alias("digest"),
                F.size(F.split(F.substring_index(full, "/", 1), r"\.")).alias("depth"),
                (F.length(full) - host_length).alias("path_length"),
                F.length(full).alias("n"), host_length.alias("host_n"))
        .groupBy("digest", "depth", "path_length", "n", "host_n")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct("verdict", "rule")).alias("entry")),
        "url-rules")
    # Both lists are bounded by the longest rule, whatever the number of rules.
    shapes = listed.agg(F.array_sort(F.collect_set("depth")), F.array_sort(F.collect_set("path_length"))).first()

    host, path = address_parts(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not shapes[0]:
        return judged.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    depth = F.size(F.split("host", r"\."))
    suffixes = F.array_compact(F.array(*[F.when(depth >= d, F.substring_index("host", ".", -d)) for d in shapes[0]]))
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in shapes[1]]))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    asked = (judged.select("host", "path").distinct()
             .select("host", "path", F.explode(expressions).alias("expression"))
             .select("host", "path", F.sha2("expression", 256).alias("asked")))
    fits = (F.substring("asked", 1, PREFIX_HEX) == F.substring("digest", 1, PREFIX_HEX)) & (F.col("asked") == F.col("digest"))
    # Stored, so that the last join sees its size: Spark broadcasts it when it is
    # small and otherwise can split a frequent address over several tasks.
    decided = materialize(
        asked.join(listed, fits).groupBy("host", "path")
        .agg(F.max_by("entry", F.struct("n", "host_n")).alias("entry")), "url-verdicts")
    return (judged.join(decided, ["host", "path"], "left")
            .select(id_col, "host", "path", F.col("entry.rule").alias("rule"),
                    F.coalesce("entry.verdict", F.lit(default)).alias("verdict")))
