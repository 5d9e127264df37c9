"""Benchmark passages in training documents, found by spaced-seed hashing.

A mask keeps some word positions of a short window and ignores the rest, so two
windows hash alike although ignored words were replaced. Every window of every
document meets the benchmark's hashes; at each hit the two texts are laid side
by side and equal words are counted. Short items get masks of their own length, which
hit every overlap that counts.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

MASKS = ("110110101", "101101011", "111000111")  # 1: the word counts, 0: it may differ
PIECE_WORDS = 64  # benchmark items are compared in pieces of this length that overlap by half
SHORT_WORDS = 14  # items up to this length are found whichever of their words were replaced
PHRASE_WORDS = 5  # shorter items are common phrases and count only as a whole text
BLOCK_WORDS = 1_000_000  # benchmark words that are broadcast at a time


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, each as a 64-bit hash, which
    costs far less than text when it is hashed again and compared. White space
    and punctuation at either end leave the hash of an empty word there."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def seed_hash(tokens: Column, at: Column, mask: str) -> Column:
    """Hash of the words that the mask keeps in the window that starts ``at``."""
    return F.xxhash64(F.lit(int(mask, 2)), *[F.get(tokens, at + i) for i, bit in enumerate(mask) if bit == "1"])


def short_masks(n: int, needed: int) -> list[tuple[int, str]]:
    """Masks for an item of ``n`` words, each with the word at which it begins, so that
    no overlap of ``needed`` words is missed: the item is cut into two more parts than
    words may differ, so two parts stay whole, and there is a mask for every two."""
    parts = min(n, n - needed + 2)
    edges = [n * i // parts for i in range(parts + 1)]
    masks = []
    for chosen in combinations(range(parts), min(2, parts)):
        kept = [i for part in chosen for i in range(edges[part], edges[part + 1])]
        masks.append((kept[0], "".join("01"[i in kept] for i in range(kept[0], kept[-1] + 1))))
    return masks


def benchmark_pieces(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Items cut into overlapping pieces: ``item_id``, ``piece`` (its words)."""
    half = PIECE_WORDS // 2
    item = F.filter(words(F.col(text_col)), lambda w: w != F.xxhash64(F.lit("")))
    return (benchmark.select(F.col(id_col).alias("item_id"), item.alias("item")).where(F.size("item") > 0)
            .select("item_id", "item", F.explode(F.sequence(
                F.lit(0), F.greatest(F.size("item") - half - 1, F.lit(0)), F.lit(half))).alias("start"))
            .select("item_id", F.slice("item", F.col("start") + 1, PIECE_WORDS).alias("piece")).distinct())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, min_share: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text", masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Contaminated documents: one row per document id and benchmark item
    (``item_id``) with ``n_equal``, the most words found equal side by side, and
    ``position``, the document's word at which the matching piece begins.

    An overlap counts from ``min_words`` equal words on, or from ``min_share`` of
    a piece that is shorter than that needs. Items of fewer than ``PHRASE_WORDS`` words
    overlap only with texts that have no other words. Null and empty texts overlap with
    nothing. Rows that repeat an id are reported once.

    No overlap with items of up to ``SHORT_WORDS`` words is missed. Of longer pieces it
    takes one window in which a mask ignores all replaced words. In random trials that
    was so for 88 of 100 overlaps of 16 words with four replaced, for 99 of 20 words with
    four replaced, and for all of 30 words and more with a sixth replaced.
    """
    span = max(SHORT_WORDS + 1, *map(len, masks))
    pieces = materialize(
        benchmark_pieces(benchmark).select("item_id", "piece", F.xxhash64("piece").alias("spread"),
                                           F.monotonically_increasing_id().alias("piece_no")), "benchmark-pieces")
    n = F.size("piece")
    total, lengths = pieces.agg(F.coalesce(F.sum(n), F.lit(0)), F.collect_set(F.when(n < span, n))).first()
    blocks = max(1, -(-total // BLOCK_WORDS))
    short = {size: short_masks(size, min(size, max(1, min(min_words, math.ceil(size * min_share))))) for size in sorted(lengths)}
    every_mask = dict.fromkeys([*masks, *(mask for own in short.values() for _, mask in own)])

    tokens = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("tokens"))
    # The outer forms spare a filter that would split every text twice.
    windows = (tokens.select("doc_id", "tokens", F.posexplode_outer("tokens").alias("at", "word"))
               .select("doc_id", "tokens", "at", F.explode_outer(F.array(*[
                   seed_hash(F.col("tokens"), F.col("at"), mask) for mask in every_mask])).alias("seed")))

    def seeds_at(places: list[tuple[Column, str]]) -> Column:
        return F.inline(F.array(*[F.struct(at.alias("from"), seed_hash(F.col("piece"), at, mask).alias("seed"))
                                  for at, mask in places]))

    def hits(block: int) -> DataFrame:
        """Pairs laid side by side: the piece's number, the document's words beside it
        and the word of the document at which the piece ``begins``."""
        own = pieces.where(F.pmod("spread", F.lit(blocks)) == block)
        widest = max(map(len, masks))
        seeds = (own.where(n >= span).select("piece_no", "piece", F.explode(F.sequence(F.lit(0), n - widest)).alias("at"))
                 .select("piece_no", seeds_at([(F.col("at"), mask) for mask in masks])))
        for size, places in short.items():
            seeds = seeds.unionAll(own.where(n == size).select(
                "piece_no", seeds_at([(F.lit(at), mask) for at, mask in places])))
        begins = F.col("at") - F.col("from")
        # White space or punctuation at a text's ends makes an empty word there.
        ends = [(w == F.xxhash64(F.lit(""))).cast("int") for w in (F.get("tokens", 0), F.element_at("tokens", -1))]
        full = F.size("tokens") - ends[0] - ends[1]
        # At most BLOCK_WORDS windows: a bounded table, whatever the benchmark's size.
        return (windows.join(F.broadcast(seeds), "seed")
                .select("doc_id", "piece_no", begins.alias("begins"), full.alias("n_words"),
                        F.slice("tokens", F.greatest(begins, F.lit(0)) + 1, PIECE_WORDS).alias("beside"))
                .distinct())

    # Stored, so that the comparison below, which Spark can't compile into the
    # scan's loop, runs on the few hits and not inside the join.
    found = (materialize(reduce(DataFrame.unionAll, [hits(b) for b in range(blocks)]), "benchmark-hits")
             .join(pieces.select("piece_no", "item_id", "piece"), "piece_no"))
    skipped = F.greatest(-F.col("begins"), F.lit(0))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.size("piece") - 1),
                            lambda i: F.get("beside", i - skipped) == F.get("piece", i)))
    return (found.where((n >= PHRASE_WORDS) | (n == F.col("n_words")))
            .select("doc_id", "item_id", "begins", n.alias("n"), equal.alias("n_equal"))
            .where(F.col("n_equal") >= F.least(F.lit(min_words), F.ceil(F.col("n") * min_share)))
            .groupBy(F.col("doc_id").alias(id_col), "item_id")
            .agg(F.max("n_equal").alias("n_equal"),
                 F.min_by("begins", F.struct(-F.col("n_equal"), F.col("begins"))).alias("position")))


def without_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """``docs`` without the contaminated documents. Null ids stay unless such a
    document is contaminated; rows that share an id share its fate."""
    found = materialize(benchmark_overlaps(docs, benchmark, id_col=id_col, text_col=text_col, **options)
                        .select(F.col(id_col).alias("leaked")).distinct(), "contaminated")
    return docs.join(found, docs[id_col].eqNullSafe(found["leaked"]), "left_anti")
