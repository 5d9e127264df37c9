"""Stretches of a text that repeat periodically, found on a grammar of its words.

Re-Pair replaces the word pairs that occur most often by new symbols until no pair
repeats; the rest is joined pair by pair. Each symbol then stands for two parts of the
text, side by side. A periodic run lies inside one of them or crosses the boundary
between them, so it is enough to look at each symbol's boundary once, however often
the symbol occurs. What is found there holds wherever the symbol stands; of runs that
lie in a longer one with the same period, the longest stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_hashes import WordHashes, spread, utf8, window_hashes

PRIMES = np.array([2147483647, 2147483629], np.uint64)
BASES = np.array([1220703125, 1664525013], np.uint64)


class Grammar:
    """Symbols of a text, each the join of two neighbours: the ``first`` word, the
    number of words ``left`` of the boundary and the ``length``. Every occurrence is
    a pair of its symbol (``symbol``) and its first word (``at``)."""

    def __init__(self, words: np.ndarray):
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.occurrences: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_symbols = 0
        text, at = np.unique(words, return_inverse=True)[1], np.arange(len(words))
        size, fresh = np.ones(len(words), np.int64), len(words)
        while len(text) > 1:
            pairs, kind, count = np.unique(text[:-1] * fresh + text[1:], return_inverse=True, return_counts=True)
            chosen = self.most_frequent(pairs, count, fresh)
            if chosen.any():
                where = np.flatnonzero(chosen[kind])
                # In a run of one symbol every other pair is replaced.
                begin = np.r_[True, np.diff(where) > 1]
                since = where - np.maximum.accumulate(np.where(begin, where, 0))
                where = where[since % 2 == 0]
                symbol = np.unique(kind[where], return_inverse=True)[1]
            else:
                where = np.arange(0, len(text) - 1, 2)
                symbol = np.arange(len(where))
            self.add(symbol, at[where], size[where], size[where] + size[where + 1])
            text[where], size[where] = fresh + symbol, size[where] + size[where + 1]
            keep = np.ones(len(text), bool)
            keep[where + 1] = False
            text, at, size = text[keep], at[keep], size[keep]
            text = np.unique(text, return_inverse=True)[1]
            fresh = len(words)
        self.first, self.left, self.length = (np.concatenate(x) for x in zip(*self.parts))
        self.symbol, self.at = (np.concatenate(x) for x in zip(*self.occurrences))

    @staticmethod
    def most_frequent(pairs: np.ndarray, count: np.ndarray, base: int) -> np.ndarray:
        """The most frequent pairs that repeat and share no symbol with one another,
        so that all of them can be replaced at once."""
        chosen, used = np.zeros(len(pairs), bool), set()
        repeated = np.flatnonzero(count > 1)
        repeated = repeated[np.argsort(-count[repeated], kind="stable")]
        for k, a, b in zip(repeated.tolist(), (pairs[repeated] // base).tolist(), (pairs[repeated] % base).tolist()):
            if a not in used and b not in used:
                used.update((a, b))
                chosen[k] = True
        return chosen

    def add(self, symbol: np.ndarray, at: np.ndarray, left: np.ndarray, length: np.ndarray) -> None:
        one = np.unique(symbol, return_index=True)[1]
        self.parts.append((at[one], left[one], length[one]))
        self.occurrences.append((self.n_symbols + symbol, at))
        self.n_symbols += len(one)


class Matcher:
    """Lengths of equal stretches, by comparing polynomial hashes of two primes."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        self.powers, self.sums = np.ones((2, n), np.uint64), np.zeros((2, n), np.uint64)
        for powers, sums, prime, base in zip(self.powers, self.sums, PRIMES, BASES):
            done, step = 1, base
            while done < n:
                powers[done:2 * done] = powers[:min(done, n - done)] * step % prime
                done, step = 2 * done, step * step % prime
            sums[1:] = np.cumsum(words % prime * powers[:-1] % prime) % prime

    def equal(self, x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether ``n`` words from ``x`` on equal those from ``y`` on, ``x`` < ``y``."""
        same = np.ones(len(x), bool)
        for powers, sums, prime in zip(self.powers, self.sums, PRIMES):
            one, other = ((sums[at + n] + prime - sums[at]) % prime for at in (x, y))
            same &= one * powers[y - x] % prime == other
        return same

    def extent(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words are equal from ``x`` and ``y`` on, or before them; ``most`` at most."""
        found = np.zeros(len(x), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = found + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            back = longer[fits] if backward else 0
            good = fits[self.equal(x[fits] - back, y[fits] - back, longer[fits])]
            found[good] = longer[good]
        return found


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows of start, length and smallest period of every maximal stretch of at least
    ``shortest`` words and two periods, by start and period. ``words`` are hashes."""
    least = shortest // 2  # so many words in a row recur one period on
    place = recurring(words, least, shortest)
    if not len(place):
        return np.empty((0, 3), np.int64)
    # Between two stretches stands a word of its own, which no run can hold.
    apart = np.r_[np.diff(place) > 1, False]
    known = np.unique(words[place], return_inverse=True)[1]
    words = np.insert(known, np.flatnonzero(apart) + 1, len(known) + np.arange(apart.sum())).astype(np.uint64)
    origin = np.insert(place, np.flatnonzero(apart) + 1, -1)

    grammar = Grammar(words)
    wide = np.flatnonzero(grammar.length >= shortest)
    low, high = grammar.first[wide], grammar.first[wide] + grammar.length[wide]
    boundary = low + grammar.left[wide]
    # Words of the run on one side of the boundary recur one period away: half of
    # ``least`` words just behind it or just before it.
    seed = least // 2
    kind = np.unique(window_hashes(words, seed), return_inverse=True)[1]
    places = np.sort(kind * len(words) + np.arange(len(kind)))
    symbol, anchor = np.tile(wide, 2), np.r_[boundary, boundary - seed]
    low, high = np.tile(low, 2), np.tile(high, 2)
    inside = (anchor >= low) & (anchor + seed <= high)
    symbol, anchor, low, high = symbol[inside], anchor[inside], low[inside], high[inside]
    own = kind[anchor] * len(words)
    begin, end = np.searchsorted(places, own + low), np.searchsorted(places, own + high - seed, side="right")
    index, place = spread(begin, end - 1)
    other = places[place] - own[index]
    x, y = np.minimum(anchor[index], other), np.maximum(anchor[index], other)
    possible = (x < y) & (2 * (y - x) <= (high - low)[index])
    index, x, y = index[possible], x[possible], y[possible]

    match = Matcher(words)
    behind = match.extent(x, y, high[index] - y)
    before = match.extent(x, y, x - low[index], backward=True)
    period, length = y - x, y + behind - x + before
    good = length >= np.maximum(shortest, 2 * period)
    crossing = np.unique(np.stack([symbol[index], x - before - low[index], length, period])[:, good], axis=1)

    # The same runs wherever their symbol stands.
    order = np.argsort(grammar.symbol, kind="stable")
    begin, end = (np.searchsorted(grammar.symbol[order], crossing[0], side=side) for side in ("left", "right"))
    index, place = spread(begin, end - 1)
    at = grammar.at[order[place]]
    return longest(origin[at + crossing[1, index]], crossing[2, index], crossing[3, index])


def recurring(words: np.ndarray, least: int, shortest: int) -> np.ndarray:
    """Numbers of the words that can be part of a run: each lies in ``least`` words
    that occur again, and ``shortest`` such words follow one another."""
    windows = window_hashes(words, least)
    order = np.sort(windows)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return np.empty(0, np.int64)
    found = again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows
    covered = np.zeros(len(words) + 2, bool)
    for i in range(1, least + 1):
        covered[i:i + len(found)] |= found
    begin, end = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    long = end - begin >= shortest
    return spread(begin[long], end[long] - 1)[1]


def longest(start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Leaves out runs inside others of the same period, and multiples of a period."""
    order = np.lexsort((-length, start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    # Periods lie apart on one axis, so that one pass finds the farthest end so far.
    shift = np.cumsum(np.r_[0, period[1:] != period[:-1]][:len(period)]) * (end.max(initial=0) + 1)
    farthest = np.maximum.accumulate(end + shift)
    new = np.r_[True, (end + shift)[1:] > farthest[:-1]][:len(end)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(end)]
    return np.stack([start, end - start, period], axis=1)[smallest]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words no run holds after its first period."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


def described(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found, ends, collapsed = [], [0], []
            for text in utf8(batch.column(1)):
                words = text.split()
                runs = find_runs(hashes.of(words), shortest)
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs)).tolist()]
                found.append(runs)
                ends.append(ends[-1] + len(runs))
                collapsed.append(b" ".join(words))
            flat = np.concatenate(found) if found else np.empty((0, 3), np.int64)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``shortest`` words and at least two periods that
    can't be extended; words one period apart are equal. ``runs`` lists each run's
    ``start`` (number of its first word, from 0), ``length`` and smallest ``period``
    in words, by start and period. ``collapsed`` is the text's words, joined by one
    space, with only the first period of every run. Words are separated by ASCII white
    space. Null and empty texts have no words and no runs; repeated rows are each
    described.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(described(shortest), f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_col))
