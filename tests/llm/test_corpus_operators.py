"""Operators on small made-up tables, compared with brute force, and their
results for null, empty, repeated and missing rows."""

import base64
import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import (decontaminate, exact_dedup, language_id, mixing, near_dedup, quality, substring_dedup,
                           token_counts, url_rules, warc)

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, rule string"
PIECES = {"▁": -3.0, "▁a": -2.0, "▁ab": -2.5, "a": -2.2, "b": -2.4, "ab": -2.3, "abc": -4.1, "c": -3.3, "bc": -2.9}


def made_up_texts(n: int = 60) -> list[tuple]:
    """Random words, with exact, near and partial copies among the documents."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 5)))
    texts: list[str] = []
    for i in range(n):
        kind = i % 6
        if kind < 3 or not texts:
            text = " ".join(word() for _ in range(rng.randint(20, 150)))
        else:
            words = rng.choice(texts).split()
            if kind == 4:
                words[rng.randrange(len(words))] = word()
            if kind == 5:
                words = [word() for _ in range(30)] + words[: len(words) // 2] + [word() for _ in range(30)]
            text = " ".join(words)
        texts.append(text)
    return [(i, text, "en", f"s{i % 3}", True, "x") for i, text in enumerate(texts)]


ODD = [(100, None, None, None, None, None), (101, "", "en", "s0", True, "x"), (102, " \t\n", "en", None, None, None),
       (103, "one", "en", "s0", True, "x"), (103, "one", "en", "s0", True, "x"), (None, "one", "en", "s0", True, "x"),
       (None, None, None, None, None, None), (104, "é ß 12 " * 3000, "fr", "s1", True, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts() + ODD, SCHEMA)


def texts(docs) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_exact_groups_match_a_dictionary(docs):
    groups: dict[str, list] = {}
    norm = lambda t: " ".join(t.replace("\t", " ").replace("\n", " ").split(" ")) if t.strip() else (" " if t else "")
    for i, text in texts(docs):
        groups.setdefault(norm(text), []).append(i)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, first[norm(t)], len(groups[norm(t)]), i == first[norm(t)], hashlib.sha256(norm(t).encode()).hexdigest())
                   for i, t in texts(docs))
    assert rows(exact_dedup.duplicate_groups(docs)) == want
    kept = exact_dedup.keep_first_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def shingles(text: str, size: int) -> frozenset:
    words = text.lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    own = [(i, shingles(t, size)) for i, t in texts(docs)]
    reach = list(range(len(own)))
    for a, (_, x) in enumerate(own):
        for b, (_, y) in enumerate(own[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and reach[a] != reach[b]:
                reach = [reach[b] if r == reach[a] else r for r in reach]
    lowest = {r: min((own[k][0] for k in range(len(own)) if reach[k] == r and own[k][0] is not None), default=None) for r in reach}
    want = Counter((i, len(s), lowest[r], i == lowest[r]) for (i, s), r in zip(own, reach))
    assert rows(near_dedup.near_duplicate_groups(docs, size)) == want


def test_blocks_return_the_likeliest_pairs_between_components():
    """Every pair that is similar enough is returned, or its components are marked as cut."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 120).astype(np.uint64)
    sets = [np.unique(np.r_[base[rng.random(120) > i % 9 / 50], rng.integers(0, 2**63, i % 7 * (1 + i % 3)).astype(np.uint64)])
            for i in range(90)]
    group = pa.table({"key": [5] * 90, "node": list(range(90)), "component": [i % 4 for i in range(90)],
                      "n_shingles": [len(s) for s in sets], "block": [i % 2 for i in range(90)], "low": [0] * 90, "high": [1] * 90,
                      "sketch": [near_dedup.parity_sketch(s) for s in sets]})
    similar = {(a, b) for b in range(90) for a in range(b) if a % 4 != b % 4 and a % 2 != b % 2
               and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    everything = near_dedup.likely_pairs(80, 10_000)(group).to_pylist()
    assert similar and similar <= {(r["a"], r["b"]) for r in everything} and not any(r["cut"] for r in everything)
    few = near_dedup.likely_pairs(80, 2)(group).to_pylist()
    between = Counter(frozenset((r["a"] % 4, r["b"] % 4)) for r in few)
    assert set(between.values()) == {2} and all(r["cut"] for r in few)
    assert set(between) == {frozenset((a % 4, b % 4)) for a, b in similar}


def test_repeated_passages_match_window_counts(docs):
    split = [(i, t.split()) for i, t in texts(docs)]
    seen = Counter(tuple(w[k:k + 35]) for _, w in split for k in range(len(w) - 34))
    want = Counter()
    for i, words in split:
        gone = set()
        for k in range(len(words) - 34):
            if seen[tuple(words[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[(i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    got = substring_dedup.repeated_passages(docs).drop("spans")
    assert rows(got) == want and any(n for _, _, n, _ in want)


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs):
    rng = random.Random(3)
    item = [f"w{rng.randrange(10**6)}" for _ in range(40)]
    changed = [w if k % 7 else "other" for k, w in enumerate(item)]
    planted = spark.createDataFrame([(200, "before it " + " ".join(item)), (201, " ".join(changed) + " after"), (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    all_docs = docs.select("doc_id", "text").unionAll(planted)
    found = decontaminate.benchmark_overlaps(all_docs, benchmark)
    assert rows(found) == Counter([(200, 1, 40, 2), (201, 1, 34, 0), (None, 1, 40, 0)])
    left = decontaminate.without_overlaps(all_docs.where("doc_id is not null"), benchmark)
    assert left.count() == all_docs.where("doc_id is not null").count() - 2
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).isEmpty()


def test_short_benchmark_items_match_all_windows(spark):
    """Items of 1 to 14 words, with words replaced or cut off at a text's ends; the
    shortest match only as a whole text."""
    rng = random.Random(5)
    draw = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    items = {n: draw(n) for n in range(1, 15)}
    texts = {i: draw(rng.randint(0, 12)) for i in range(300)}
    for n, item in items.items():
        for i, away in enumerate(itertools.combinations(range(n), n - min(12, math.ceil(0.8 * n)))):
            texts[2000 + 100 * n + i] = ["z"] * (i % 3) + ["y" if k in away else w for k, w in enumerate(item)] + ["z"] * (i % 2)
    texts |= {1000 + n: ["x", *item, "y"] for n, item in items.items()}
    want = {}
    for doc, text in texts.items():
        for n, item in items.items():
            equal = [(sum(0 <= b + i < len(text) and text[b + i] == w for i, w in enumerate(item)), -b)
                     for b in range(-n, len(text) + 1)]
            if max(equal)[0] >= min(12, math.ceil(0.8 * n)) and (n >= 5 or text == item):
                want[doc, n] = max(equal)
    found = decontaminate.benchmark_overlaps(
        spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.n_equal, -r.position) for r in found.collect()} == want
    assert {(1000 + n, n) for n in items if n >= 5} <= set(want) and (2100, 1) in want


def test_mixing_reaches_the_target_shares(spark, docs):
    big = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") < 5000, "a").when(F.col("id") < 5900, "b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("gone", 5.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mixing.mix_sources(big, weights).groupBy("source").count().collect()}
    assert abs(got["a"] - 1500) < 150 and abs(got["b"] - 3000) < 250 and abs(got[None] - 1500) < 400
    # One document that weighs as much as all others.
    lone = big.withColumn("source", F.when(F.col("doc_id") == 0, "a").otherwise("b"))
    got = {r.source: r["count"] for r in mixing.mix_sources(lone, mixing.tempered_weights(lone, 0.0), epochs=50.0).groupBy("source").count().collect()}
    assert abs(got["a"] - 150_000) < 2000 and abs(got["b"] - 150_000) < 2000
    again = mixing.mix_sources(docs, mixing.tempered_weights(docs), seed=4)
    assert again.columns == [*docs.columns, "copy_no"]
    assert rows(again) == rows(mixing.mix_sources(docs, mixing.tempered_weights(docs), seed=4))


def test_copies_invert_the_poisson_distribution(docs):
    """Each document's copies are the first count whose probability passes its draw."""
    some = docs.where("doc_id < 60")
    rates = {r.source: r.rate for r in mixing.repetition_rates(some, mixing.tempered_weights(some, 2.0), 3.0).collect()}
    want = Counter()
    for r in some.select("doc_id", "source", F.xxhash64(F.lit(7), "doc_id", "text").alias("draw")).collect():
        uniform, below, k = (r.draw % 2**64 >> 11) * 2.0**-53, 0.0, 0
        while (below := below + math.exp(-rates[r.source]) * rates[r.source] ** k / math.factorial(k)) <= uniform:
            k += 1
        want[r.doc_id] = k
    got = mixing.mix_sources(some, mixing.tempered_weights(some, 2.0), 3.0, seed=7)
    assert Counter(r.doc_id for r in got.collect()) == +want


def test_token_counts_match_an_independent_tokenizer(docs):
    from tokenizers import Tokenizer, models

    vocabulary = [("<unk>", -100.0), *PIECES.items()]
    judge = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    strip = str.maketrans("de", "bc")
    plain = docs.where("doc_id < 60").withColumn("text", F.translate("text", "de", "bc"))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(plain, PIECES).collect()}
    for i, text in texts(docs.where("doc_id < 60")):
        words = text.translate(strip).split()
        assert got[i] == (len(words), sum(len(judge.encode("▁" + w).ids) for w in words))
    assert rows(token_counts.count_tokens(docs.where("doc_id in (100, 101, 102)"), PIECES)) == Counter([(100, 0, 0), (101, 0, 0), (102, 0, 0)])


def test_address_rules(spark):
    urls = {1: "http://a.example.net/en/7?x", 2: "https://B.NET/x", 3: "http://example.net", 4: None, 5: "no scheme", 6: "http://x.org/fr/",
            7: "ftp://example.com/de/a#t", 8: "http://notnet/en/", 9: "http://q.com/?u=http://b.net/"}
    rules = url_rules.rule_table(spark, [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")])
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_addresses(pages, rules).collect()}
    assert got == {1: ("a.example.net", "/en/7", "example.net/en/", "allow"), 2: ("b.net", "/x", "net/", "block"),
                   3: ("example.net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("x.org", "/fr/", "org/fr/", "allow"), 7: ("example.com", "/de/a", "example.com/de/", "block"),
                   8: ("notnet", "/en/", None, "allow"), 9: ("q.com", "/", None, "allow")}
    assert url_rules.judge_addresses(pages, rules.limit(0)).count() == len(urls)


def test_archives_round_trip(spark, tmp_path):
    body = "<html><body class='page'><p>" + "word " * 40 + "</p></body></html>"
    pages = [(i, f"http://h/{i} ü", body.replace("word", f"w{i % 9}")) for i in range(40)] + [(50, None, None), (51, "u\r\nX: y", ""), (None, "u", "lone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    got = {r.id: r for r in warc.read_archives(spark, path, warc.write_archives(table, path)).collect()}
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for i, _, html in pages:
        row, payload, original = got[None if i is None else str(i)], (html or "").encode(), first[html or ""]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if i == original else ("revisit", str(original)))
        assert row.payload == (payload if i == original else None)
    empty = f"{tmp_path}/none"
    assert warc.read_archives(spark, empty, warc.write_archives(table.limit(0), empty)).isEmpty()


def test_models_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = language_id.identify_languages(docs).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()
    labels = spark.read.parquet(f"{small}/labels.parquet")
    scored = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out")
    assert scored.where("quality = predicted").count() > 0.9 * scored.count()


def test_models_on_odd_rows(spark, docs):
    found = {(r.doc_id, r.lang_pred, r.score) for r in language_id.identify_languages(docs).collect() if r.doc_id in (100, 101, 102)}
    assert found == {(i, "und", 0.0) for i in (100, 101, 102)}
    assert language_id.keep_identified(docs).columns == docs.columns
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, None)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()


def test_expected_language_pairs_match_all_labellings():
    rng = np.random.default_rng(2)
    lengths, transitions = np.array([4, 1, 3]), rng.normal(size=(3, 3))
    starts, emissions = np.cumsum(lengths) - lengths, rng.normal(size=(8, 3))
    want = np.zeros((3, 3))
    for start, n in zip(starts, lengths):
        labellings = list(itertools.product(range(3), repeat=int(n)))
        weights = np.exp([sum(emissions[start + i, k] for i, k in enumerate(own)) + sum(transitions[a, b] for a, b in zip(own, own[1:]))
                          for own in labellings])
        for own, weight in zip(labellings, weights / weights.sum()):
            for pair in zip(own, own[1:]):
                want[pair] += weight
    found = np.zeros((3, 3))
    language_id.forward_backward(emissions, starts, lengths, transitions, found)
    assert np.allclose(found, want)


def test_transitions_are_learned(monkeypatch):
    # Made-up languages that share half of their words.
    rng = random.Random(4)
    passages = [(lang, [rng.choice(own + "xyz") * 3 for _ in range(100)]) for lang, own in [("l1", "abc"), ("l2", "def")] * 20]
    learned = language_id.fit(passages).transitions
    monkeypatch.setattr(language_id, "EPOCHS", 0)
    assert not np.allclose(learned, language_id.fit(passages).transitions, atol=0.01)


def test_mixed_and_short_texts_are_kept(spark):
    # Made-up languages, each with letters of its own; all three share the word "xyz".
    rng = random.Random(3)
    alphabets = {"l1": "abcdef", "l2": "ghijkl", "l3": "mnopqr"}
    text = lambda lang, n: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(n))
    labelled = [(i, f"{text(lang, 20)} xyz {text(lang, 20)}", lang) for i, lang in enumerate(list(alphabets) * 40)]
    mixed = (1000, " ".join(text(lang, 30) for lang in alphabets), None)
    short = [(1001, "xyz", None), (1002, text("l2", 1), None)]
    docs = spark.createDataFrame([*labelled, mixed, *short, (1003, "12 34", None), (1004, None, None)],
                                 "doc_id long, text string, lang string")
    scores = {r.doc_id: r.score for r in language_id.identify_languages(docs).collect()}
    assert scores[1000] < 0.4
    kept = {r.doc_id for r in language_id.keep_identified(docs).collect()}
    assert kept == {r[0] for r in labelled} | {1000, 1001, 1002}


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.duplicate_groups(none), exact_dedup.keep_first_copies(none), near_dedup.near_duplicate_groups(none),
                   substring_dedup.repeated_passages(none), language_id.identify_languages(none), language_id.keep_identified(none),
                   token_counts.count_tokens(none, PIECES), mixing.mix_sources(none, mixing.tempered_weights(none)),
                   quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int"))):
        assert result.isEmpty()
