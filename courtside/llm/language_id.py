"""Language of documents by a linear-chain conditional random field over words.

Each word's score per language comes from its affixes, its character n-grams and
a lexicon; learned transitions tie neighbouring words together. The
forward-backward algorithm gives every word its probabilities in context, also
where a text switches languages, and their sum over the text decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_hashes import scramble, utf8

UNKNOWN = "und"
FEATURES = 1 << 16
RUN_WORDS = 2_000  # longer texts are labelled in runs of this many words
BATCH_WORDS = 500_000  # words whose probabilities are in memory at a time
SCORED_WORDS = 50_000  # distinct words whose features are in memory at a time
PASSAGES_PER_LANGUAGE = 300  # the model's training sample: so many passages
PASSAGE_WORDS = 150  # of so many words for each language
SWITCH_WORDS = 25  # training sequences change language after so many words
SEQUENCE_WORDS = 50
EPOCHS = 15


class Model:
    """Weights of hashed features per language, transitions and the lexicon."""

    def __init__(self, languages: list[str], lexicon: dict[str, int]):
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words' features, one word's after another's, and where
        each word's begin. With marks at both ends of a word, its n-grams of two
        and three characters include its affixes of one and two; affixes of three
        and the language whose lexicon lists the word are added."""
        cores = [word.lower() for word in words]
        marked = [f"^{core}$" for core in cores]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        ends = np.cumsum(lengths)
        starts = ends - lengths
        codes = np.frombuffer(("".join(marked) + "^^").encode("utf-32-le"), np.uint32).astype(np.uint64)
        width = np.uint64(21)  # bits of a character's code
        two = codes[:-2] << width | codes[1:-1]
        three = two << width | codes[2:]
        found = np.column_stack([two, three])
        # The n-grams that would run past a word's end make room for its other features.
        found[ends - 1, 0] = three[np.minimum(starts + 1, ends - 3)] | np.uint64(1 << 63)
        found[ends - 1, 1] = ~three[np.maximum(ends - 4, starts)]
        found[ends - 2, 1] = np.fromiter((self.lexicon.get(core, -1) + 1 for core in cores), np.uint64, len(cores))
        return (scramble(found.ravel()) % np.uint64(FEATURES)).astype(np.int64), 2 * starts

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language."""
        scores = [np.zeros((0, len(self.languages)), np.float32)]
        for first in range(0, len(words), SCORED_WORDS):
            flat, starts = self.features(words[first:first + SCORED_WORDS])
            scores.append(np.add.reduceat(self.weights[flat], starts))
        return np.concatenate(scores)


def forward_backward(emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Probabilities of each word's languages. Sequences lie one after another
    in ``emissions`` and advance together, one word a step. The expected number
    of neighbours with each pair of languages is added to ``pairs``, if given."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    ahead = np.empty_like(local)
    for t in range(steps):
        at = starts[:active[t]] + t
        state = local[at] if t == 0 else local[at] * (state[:active[t]] @ move)
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(starts), emissions.shape[1]), emissions.dtype)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        after = local[starts[:n] + t + 1] * back[:n]
        onward = after @ move.T
        if pairs is not None:
            here = ahead[starts[:n] + t]
            pairs += (here / (here * onward).sum(axis=1, keepdims=True)).T @ after * move
        back[:n] = onward / onward.sum(axis=1, keepdims=True)
        ahead[starts[:n] + t] *= back[:n]
    return ahead / ahead.sum(axis=1, keepdims=True)


def held_back(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def training_passages(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, list[str]]]:
    """A bounded sample of labelled passages: for each language about
    ``PASSAGES_PER_LANGUAGE`` documents chosen by hash, and from each one run of
    at most ``PASSAGE_WORDS`` words at a random place."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & ~held_back(id_col, 4, 2))
    sizes = [row.asDict() for row in labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()]
    if not sizes:
        return []
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for s in sizes for x in (s["lang"], min(1.0, PASSAGES_PER_LANGUAGE / s["n"]))])
    words = F.split(F.trim(F.col(text_col)), r"\s+")
    place = F.pmod(F.xxhash64("id"), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)) + 1).cast("int") + 1
    sample = (labelled.where(draw < share[F.col(lang_col)])
              .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), words.alias("words"))
              .select("lang", "id", F.slice("words", place, PASSAGE_WORDS).alias("words")))
    return [(row["lang"], row["words"]) for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["id"]))]


def fit(passages: list[tuple[str, list[str]]]) -> Model | None:
    """Trains the field on passages spliced together, so that it sees texts that
    switch languages; none without any passage."""
    if not passages:
        return None
    languages = sorted({lang for lang, _ in passages})
    seen: dict[str, Counter] = defaultdict(Counter)
    for lang, words in passages:
        for word in words:
            seen[word.lower()][languages.index(lang)] += 1
    lexicon = {word: by.most_common(1)[0][0] for word, by in seen.items()
               if by.total() >= 5 and by.most_common(1)[0][1] >= 0.9 * by.total()}
    model = Model(languages, lexicon)

    rng = np.random.default_rng(0)
    pieces = [(languages.index(lang), words[i:i + SWITCH_WORDS]) for lang, words in passages for i in range(0, len(words), SWITCH_WORDS)]
    # Half of the pieces stay beside their neighbour, half are dealt anew.
    moved = np.flatnonzero(rng.random(len(pieces)) < 0.5)
    order = np.arange(len(pieces))
    order[moved] = rng.permutation(moved)
    text = [(word, lang) for i in order for lang, words in [pieces[i]] for word in words]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(word for word, _ in text))}
    ids = np.array([vocabulary[word] for word, _ in text])
    gold = np.array([lang for _, lang in text])
    starts = np.arange(0, len(ids), SEQUENCE_WORDS)
    lengths = np.minimum(SEQUENCE_WORDS, len(ids) - starts)
    flat, firsts = model.features(list(vocabulary))
    owners = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(flat))))
    inside = np.ones(len(ids), bool)
    inside[starts] = False
    follows = np.flatnonzero(inside)
    size = len(languages)
    pairs = np.bincount(gold[follows - 1] * size + gold[follows], minlength=size * size).reshape(size, size)
    # The pairs' frequencies are where the transitions start; adaptive gradient
    # steps then fit them together with the words' weights.
    model.transitions = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True)).astype(np.float32)
    history = np.full_like(model.weights, 1e-6)
    moves = (pairs + 1.0) ** 2  # so that small differences from the counts move little
    for _ in range(EPOCHS):
        by_word = np.add.reduceat(model.weights[flat], firsts)
        expected = np.zeros((size, size))
        error = -forward_backward(by_word[ids], starts, lengths, model.transitions, expected)
        error[np.arange(len(ids)), gold] += 1
        for lang in range(size):
            of_word = np.bincount(ids, error[:, lang], len(vocabulary))
            step = np.bincount(flat, of_word[owners], FEATURES) - 0.01 * model.weights[:, lang]
            history[:, lang] += step ** 2
            model.weights[:, lang] += (0.3 * step / np.sqrt(history[:, lang])).astype(np.float32)
        step = pairs - expected - 0.01 * model.transitions
        moves += step ** 2
        model.transitions += (0.3 * step / np.sqrt(moves)).astype(np.float32)
    return model


def labeller(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in batches:
            texts, found, first = utf8(batch.column(1)), [], 0
            while first < len(texts):
                last, n = first, 0
                while last < len(texts) and (last == first or n < BATCH_WORDS):
                    n += texts[last].count(b" ") + 1
                    last += 1
                found += label(texts[first:last], model)
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["id", "lang_pred", "score"])
    return run


def label(texts: list[bytes], model: Model | None) -> list[tuple[str, float]]:
    """Language and score of each text; the score is the language's mean
    probability over the words that have a letter."""
    split = [text.split() for text in texts]
    coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    words = [word.decode() for word in coded.dictionary.to_pylist()]
    if model is None or not words:
        return [(UNKNOWN, 0.0)] * len(texts)
    lettered = np.array([any(map(str.isalpha, word)) for word in words])
    flat, sizes = coded.indices.to_numpy(), np.array([len(own) for own in split])
    ends = np.cumsum(sizes)
    starts = np.concatenate([np.arange(end - n, end, RUN_WORDS) for end, n in zip(ends, sizes)])
    lengths = np.diff(np.append(starts, len(flat)))
    shares = forward_backward(model.emissions(words)[flat], starts, lengths, model.transitions) * lettered[flat, None]
    totals = np.zeros((len(texts), len(model.languages)))
    some = sizes > 0
    totals[some] = np.add.reduceat(shares, (ends - sizes)[some])
    best, n = totals.argmax(axis=1), totals.sum(axis=1)
    return [(model.languages[k], float(min(1.0, row[k] / all_))) if all_ > 0 else (UNKNOWN, 0.0)
            for k, row, all_ in zip(best, totals, n)]


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``lang_pred`` and ``score`` (0 to 1).

    The field learns from a bounded sample of the labelled documents that are not
    held out. Texts that are null or have no letter, and all texts if nothing is
    labelled, get ``und`` and 0. Of equal totals the language first in the
    alphabet wins. Repeated rows get equal results.
    """
    model = fit(training_passages(docs, id_col, text_col, lang_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES x languages numbers
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(labeller(shared), f"id {kind}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), held_back("id", 4, 2).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those that get ``und``. A low score is no reason to drop a
    text: it is one language's share, which is small where languages mix evenly.
    All columns stay as they are."""
    model = fit(training_passages(docs, id_col, text_col, lang_col))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one = pa.RecordBatch.from_arrays([batch.column(place), batch.column(place)], ["id", "text"])
            for found in labeller(shared)(iter([one])):
                known = [lang != UNKNOWN for lang in found.column(1).to_pylist()]
                yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
