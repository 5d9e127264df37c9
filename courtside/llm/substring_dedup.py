"""Repeated passages across documents, found by seed and extend.

Seeds are winnowed anchors: of every window of words, the short run of words that
hashes lowest. Equal windows have equal anchors, so only windows around an anchor
that occurs again can repeat. Around those the match is extended in both
directions word by word: every window there is compared by its digest, and
repeated windows that overlap merge into maximal passages.

Both comparisons group by hash and report what occurs once, together with its
document. So copies are added up before they are shuffled, no two documents are
ever paired, and a passage in a third of all documents costs no more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_hashes import WordHashes, utf8, window_hashes
from courtside.session import materialize

ANCHOR_WORDS = 10


def anchor_places(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the lowest value (the last of equals) of every ``width``
    neighbours, from the winners of stretches that double in length."""
    if len(grams) < width:
        return np.empty(0, np.int64)

    def better(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(grams[right] <= grams[left], right, left)

    best, length = np.arange(len(grams)), 1
    while length * 2 <= width:
        best = better(best[:-length], best[length:])
        length *= 2
    rest = width - length
    return np.unique(better(best[:len(best) - rest], best[rest:]))


class Passages:
    """A text's words, its windows of ``size`` words and their anchors."""

    def __init__(self, text: bytes, size: int, hashes: WordHashes):
        self.words, self.size = text.split(), size
        self.reach = size - min(ANCHOR_WORDS, size) + 1  # windows that hold a given anchor
        known = hashes.of(self.words)
        self.windows = window_hashes(known, size)
        grams = window_hashes(known, min(ANCHOR_WORDS, size))
        self.places = anchor_places(grams, self.reach)
        self.anchors = grams[self.places].astype(np.int64)

    def around(self, places: np.ndarray) -> np.ndarray:
        """Which windows hold an anchor at one of ``places``."""
        edges = np.zeros(len(self.windows) + 1, np.int64)
        np.add.at(edges, np.maximum(places - self.reach + 1, 0), 1)
        np.add.at(edges, np.minimum(places + 1, len(self.windows)), -1)
        return np.cumsum(edges[:-1]) > 0

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and how often each occurs; at least twice if a window
        around it repeats within the text."""
        values, index, counts = np.unique(self.anchors, return_inverse=True, return_counts=True)
        _, same, times = np.unique(self.windows, return_inverse=True, return_counts=True)
        if len(times) < len(self.windows):
            again = np.concatenate([[0], np.cumsum(times[same] > 1)])
            last = np.minimum(self.places + 1, len(self.windows))
            counts[index[again[last] > again[np.maximum(self.places - self.reach + 1, 0)]]] += 1
        return values, counts

    def result(self, repeated: np.ndarray) -> tuple[int, int, list[dict[str, int]], str]:
        """Words, removed words, removed passages and the digest of what is kept,
        given which windows are repeated."""
        edges = np.zeros(len(self.words) + 1, np.int64)
        starts = np.flatnonzero(repeated)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + self.size, -1)
        gone = np.cumsum(edges[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
        spans = [{"from": int(a), "to": int(b)} for a, b in zip(turns[::2], turns[1::2])]
        kept = [word for word, out in zip(self.words, gone) if not out] if spans else self.words
        return len(self.words), int(gone.sum()), spans, hashlib.sha256(b" ".join(kept)).hexdigest()


Batches = Iterator[pa.RecordBatch]
SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
RESULT = "n_words long, n_removed long, spans array<struct<from:long,to:long>>, kept_sha256 string"


def counted(key: list, values: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (hash, n, key) from each document's hashes and counts."""
    sizes = [len(own) for own in values]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([*values, np.empty(0, np.int64)]).astype(np.int64)),
         pa.array(np.concatenate([*counts, np.empty(0, np.int64)]).astype(np.int32)),
         pa.array(np.repeat(np.array(key, np.int64), sizes))], ["hash", "n", "key"])


def find_anchors(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        hashes = WordHashes()
        for batch in batches:
            found = [Passages(text, size, hashes).anchor_counts() for text in utf8(batch.column(1))]
            yield counted(batch.column(0).to_pylist(), [v for v, _ in found], [n for _, n in found])
    return run


def listed(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's list of hashes; empty for null."""
    for value in column:
        yield np.asarray(value.values) if value.is_valid else np.empty(0, np.int64)


def settle_or_pass_on(size: int) -> Callable[[Batches], Batches]:
    """Results of texts without any repeated anchor; others go on with their text
    and the anchors that occur nowhere else."""
    def run(batches: Batches) -> Batches:
        hashes = WordHashes()
        for batch in batches:
            rows, texts = [], []
            for text, lone in zip(utf8(batch.column(2)), listed(batch.column(3))):
                own = Passages(text, size, hashes)
                settled = np.isin(own.anchors, lone).all()
                rows.append(own.result(np.zeros(len(own.windows), bool)) if settled else (None,) * 4)
                texts.append(None if settled else text)
            n_words, n_removed, spans, digests = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary()),
                 pa.array([None if t is None else lone for t, lone in zip(texts, batch.column(3).to_pylist())], pa.list_(pa.int64())),
                 pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, SPANS), pa.array(digests, pa.string())],
                ["id", "key", "text", "lone", "n_words", "n_removed", "spans", "kept_sha256"])
    return run


def candidates(own: Passages, lone: np.ndarray) -> np.ndarray:
    return own.around(own.places[~np.isin(own.anchors, lone)])


def extend(size: int) -> Callable[[Batches], Batches]:
    """Every window around a repeated anchor, with its count in the document."""
    def run(batches: Batches) -> Batches:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text, lone in zip(utf8(batch.column(1)), listed(batch.column(2))):
                own = Passages(text, size, hashes)
                found.append(np.unique(own.windows[candidates(own, lone)].astype(np.int64), return_counts=True))
            yield counted(batch.column(0).to_pylist(), [v for v, _ in found], [n for _, n in found])
    return run


def remove(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text, lone, once in zip(utf8(batch.column(1)), listed(batch.column(2)), listed(batch.column(3))):
                own = Passages(text, size, hashes)
                rows.append(own.result(candidates(own, lone) & ~np.isin(own.windows.astype(np.int64), once)))
            n_words, n_removed, spans, digests = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, SPANS),
                 pa.array(digests, pa.string())], ["id", "n_words", "n_removed", "spans", "kept_sha256"])
    return run


def occurring_once(hashes: DataFrame, name: str) -> DataFrame:
    """For each document (``of``), those of its hashes that occur once in all."""
    return (hashes.groupBy("hash").agg(F.sum("n").alias("n"), F.min("key").alias("of")).where("n = 1")
            .groupBy("of").agg(F.collect_list("hash").alias(name)))


def repeated_passages(docs: DataFrame, min_words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed``, ``spans`` (the
    repeated passages as ranges of word numbers) and ``kept_sha256`` of the other
    words joined by one space.

    A passage is repeated if each of its runs of ``min_words`` words also starts
    somewhere else, in this document or another. All its occurrences are removed,
    the first as well. Words are separated by ASCII white space and compared by
    64-bit hashes of runs. Null texts have no words. Repeated rows count as two
    documents, so texts of at least ``min_words`` words vanish from both.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # The key only brings lists of hashes back to their text; should two
    # documents share one, neither result changes.
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    anchors = rows.select("key", "text").mapInArrow(find_anchors(min_words), "hash long, n int, key long")
    sorted_out = materialize(
        rows.join(occurring_once(anchors, "lone"), F.col("key") == F.col("of"), "left").select("id", "key", "text", "lone")
        .mapInArrow(settle_or_pass_on(min_words), f"id {kind}, key long, text binary, lone array<long>, {RESULT}"), "seeded-texts")
    going_on = sorted_out.where("text is not null")
    windows = going_on.select("key", "text", "lone").mapInArrow(extend(min_words), "hash long, n int, key long")
    removed = (going_on.select("id", "key", "text", "lone").join(occurring_once(windows, "once"), F.col("key") == F.col("of"), "left")
               .select("id", "text", "lone", "once").mapInArrow(remove(min_words), f"id {kind}, {RESULT}"))
    return (sorted_out.where("text is null").select("id", "n_words", "n_removed", "spans", "kept_sha256")
            .unionByName(removed).withColumnRenamed("id", id_col))
