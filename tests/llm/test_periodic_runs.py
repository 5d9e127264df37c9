"""Periodic runs against a search over every period."""

import random

import numpy as np

from courtside.llm.periodic_runs import find_runs, periodic_runs
from courtside.llm.word_hashes import WordHashes


def every_run(words: list, shortest: int) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(shortest, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((*run, period) for run, period in found.items())


def made_up_words(rng: random.Random, letters: str) -> list[str]:
    words = []
    for _ in range(rng.randint(1, 6)):
        unit = rng.choices(letters, k=rng.randint(1, 12))
        words += unit * rng.randint(1, 6) + unit[:rng.randint(0, len(unit))]
    return words


def test_runs_equal_a_search_over_every_period():
    rng, hashes = random.Random(3), WordHashes()
    for i in range(1500):
        words = made_up_words(rng, ("ab", "abcd", "abcdefghijklmnop")[i % 3])
        shortest = (12, 12, 7)[i // 3 % 3]
        found = find_runs(hashes.of([w.encode() for w in words]), shortest)
        assert [tuple(r) for r in found.tolist()] == every_run(words, shortest), words


def test_a_long_text_of_one_sentence():
    words = np.arange(50_000, dtype=np.uint64) % 9
    assert find_runs(words).tolist() == [[0, 50_000, 9]]


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b " * 7), (4, "a b " * 7), (None, "x" + " y" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 runs", "2 collapsed")
    found = sorted(periodic_runs(docs).collect(), key=lambda r: (r.doc_id or 9, r.collapsed))
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 14, 2)], "a b"), (4, [(0, 14, 2)], "a b"), (None, [(1, 12, 1)], "x y")]
    assert periodic_runs(docs.limit(0)).isEmpty()
