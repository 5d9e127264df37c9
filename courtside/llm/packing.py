"""Packing of tokenized documents into training sequences of a controlled mix.

Every source has a queue of its documents' tokens. Sequences are filled by deficit
round-robin: in each round a source may place its share of one sequence, and the
fraction of a token that it could not place is carried on to the next round. Rounds
lie end to end and are cut into sequences, so every sequence holds the sources in
their target proportions until one runs out.

A source's credit after any number of rounds is known from its share alone. So a
token's round, and with it its place, follows from its position in its queue, and all
partitions are packed at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.word_hashes import spread, utf8
from courtside.session import materialize

TOKENIZER = "word_bpe_49k.json"
CREDIT = 1 << 16  # a credit of one token; shares are kept in such parts
LEAST_SHARE = 0.01  # of a sequence; smaller sources share one queue, so there are at most 101


class WordTokens(dict):
    """Token ids of each word (UTF-8) as little-endian 32-bit values."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_str(tokenizer)
        self.stops = {stop: self.encode(stop.decode()) for stop in (b".", b",")}

    def encode(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encodes the words that are new, those of letters alone a thousand at a time."""
        if len(self) > 1_200_000:  # bounds the memory of a long-running worker
            self.clear()
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        stopped = [word for word in new if word[-1:] in self.stops and word[:-1].isalpha()]
        plain = [word for word in new if word.isalpha()] + list({word[:-1] for word in stopped} - new - self.keys())
        for start in range(0, len(plain), 1000):
            part = plain[start:start + 1000]
            found = self.model.encode(b" ".join(part).decode(), add_special_tokens=False)
            packed = np.array(found.ids, "<u4").tobytes()
            edges = np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1)).tolist()
            self.update((word, packed[4 * a:4 * b]) for word, a, b in zip(part, edges, edges[1:]))
        self.update((word, self[word[:-1]] + self.stops[word[-1:]]) for word in stopped)
        for word in new:
            if word not in self:
                self[word] = self.encode(word.decode())


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """Kept for the next tasks of the same worker."""
    return WordTokens(tokenizer)


def tokenized(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents (id, source, text) with their tokens and the number of tokens of
    the same source that come before them in the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, placed = word_tokens(tokenizer), {}
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            split = [text.split() for text in utf8(batch.column(2))]
            words.learn(split)
            ids = [b"".join(map(words.__getitem__, text)) + end for text in split]
            before = []
            for source, own in zip(batch.column(1).to_pylist(), ids):
                before.append(placed.get(source, 0))
                placed[source] = before[-1] + len(own) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.full(len(ids), part, np.int64)), pa.array(before, pa.int64()),
                 pa.array([len(own) // 4 for own in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "source", "part", "before", "n", "ids"])
    return run


@dataclass
class Rounds:
    """The queues' sizes in tokens, their credit per round and the sequences' length."""

    sizes: np.ndarray
    credits: np.ndarray
    length: int

    def __post_init__(self):
        self.last = -(-self.sizes * CREDIT // self.credits)  # the round after which a queue is empty
        total = int(self.sizes.sum())
        # What is left after the last full sequence makes sequences of the powers of
        # two that it consists of, which need no padding.
        full, rest = divmod(total, self.length)
        tail = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.full, self.tail = full, full * self.length + np.cumsum([0, *tail])

    def placed(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has placed before each of ``rounds``."""
        done = np.minimum(rounds[:, None], self.last) * self.credits // CREDIT
        return np.minimum(done, self.sizes)

    def sequence(self, place: np.ndarray) -> np.ndarray:
        late = self.full + np.searchsorted(self.tail, place, side="right") - 1
        return np.where(place < self.full * self.length, place // self.length, late)

    def begin(self, sequence: np.ndarray) -> np.ndarray:
        late = self.tail[np.clip(sequence - self.full, 0, len(self.tail) - 1)]
        return np.where(sequence < self.full, sequence * self.length, late)

    def pieces(self, queue: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts documents, each at position ``first`` of its queue and ``n`` tokens
        long: document, start in it, length, sequence and offset of each piece."""
        credit = self.credits[queue]
        doc, turn = spread(((first + 1) * CREDIT - 1) // credit, ((first + n) * CREDIT - 1) // credit)
        distinct, row = np.unique(turn, return_inverse=True)
        now, then = self.placed(distinct), self.placed(distinct + 1)
        served = np.cumsum(then - now, axis=1) - (then - now) + now.sum(axis=1)[:, None]
        own = queue[doc]
        begin = np.maximum(first[doc], now[row, own])
        size = np.minimum((first + n)[doc], then[row, own]) - begin
        start, place = begin - first[doc], served[row, own] + begin - now[row, own]
        # A source that is alone in the end places its rounds side by side.
        new = np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + size[:-1])][:len(doc)]
        head = np.flatnonzero(new)
        size = np.add.reduceat(size, head) if len(head) else size
        doc, start, place = doc[head], start[head], place[head]

        piece, sequence = spread(self.sequence(place), self.sequence(place + size - 1))
        low = np.maximum(place[piece], self.begin(sequence))
        high = np.minimum((place + size)[piece], self.begin(sequence + 1))
        return doc[piece], start[piece] + low - place[piece], high - low, sequence, low - self.begin(sequence)


def cut_documents(rounds: Rounds) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, len(whole), 1000)):
            n = batch.column(3).to_numpy()
            doc, start, length, sequence, offset = rounds.pieces(batch.column(1).to_numpy(), batch.column(2).to_numpy(), n)
            ids = batch.column(4).to_pylist()
            cut = [ids[d][4 * a:4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), (start + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(cut, pa.binary()),
                 *map(pa.array, (n[doc], sequence, offset))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, targets: dict[str, float] | None = None, length: int = 4096, end_id: int = 2,
                   tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """One row per piece of a document: its id, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian 32-bit token ids), ``doc_tokens``
    (of the whole document, with ``end_id`` behind its text), ``sequence_id`` and
    ``offset`` (the piece's place in that sequence).

    ``targets`` gives sources their shares of every sequence; by default these are
    their shares of all tokens, so that all sources last to the end. Sources with less
    than a hundredth share one queue, which gets a hundredth at least. Null sources
    are a source. Null and empty texts are ``end_id`` alone; repeated rows are packed
    one by one. Only the last few sequences are shorter than ``length``, each a power
    of two. The tokenizer must keep letters, white space and stops apart; its file
    defaults to one in the folder that TOKENIZER_DIR names.
    """
    model = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text()
    kind = docs.schema[id_col].dataType.simpleString()
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    tokens = materialize(
        docs.select(F.col(id_col), source, F.col(text_col))
        .mapInArrow(tokenized(model, end_id), f"id {kind}, source string, part long, before long, n long, ids binary"), "tokens")

    # One row per source and input partition, whatever the number of documents.
    sizes = materialize(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")), "source-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    named = {f"={name}": share / sum(targets.values()) for name, share in (targets or {}).items()}
    large = (F.col("source").isin(*named) if named else F.lit(True)) & (F.col("tokens") >= total * LEAST_SHARE)
    by_source = sizes.groupBy("source").agg(F.sum("n").alias("tokens")).select("source", F.when(large, F.col("source")).alias("queue"))
    queued = materialize(sizes.join(by_source, "source"), "queues")
    rows = queued.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").collect()  # 101 at most
    shares = np.array([named.get(r.queue, 0.0) if named else r.n / total for r in rows])
    credits = (np.maximum(shares * length, max(1, LEAST_SHARE * length)) * CREDIT).astype(np.int64)
    rounds = Rounds(np.array([r.n for r in rows], np.int64), credits, length)

    number = F.lit(-1)
    for i, r in enumerate(rows):
        number = F.when(F.col("queue").eqNullSafe(F.lit(r.queue)), i).otherwise(number)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    begins = queued.select("source", "part", number.cast("long").alias("number"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    return (tokens.join(begins, ["source", "part"]).select("id", "number", (F.col("begin") + F.col("before")).alias("first"), "n", "ids")
            .mapInArrow(cut_documents(rounds), f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
