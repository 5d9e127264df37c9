"""Token counts under a unigram vocabulary.

A word's best segmentation is the chain of pieces with the highest sum of log
probabilities. Distinct words share most of their beginnings, so they are walked
in the order of their trie: the forward scores of a common beginning are computed
once and each word only adds the characters that are new. Sorted words are the
trie in depth-first order, which keeps one path in memory instead of all nodes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_hashes import utf8

SPACE = "▁"  # marks the beginning of a word in the vocabulary
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
MODEL = "piece_bpe_32k.model"


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary whose order is by rank, with the log
    probabilities that Zipf's law gives those ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    usable.sort(key=lambda i: -model.get_score(i))
    total = sum(1 / rank for rank in range(1, len(usable) + 1))
    return {model.id_to_piece(i): -math.log(rank * total) for rank, i in enumerate(usable, 1)}


def shared_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def count_pieces(words: list[str], pieces: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Tokens of each of the sorted ``words``. A character that no piece covers
    counts as its UTF-8 bytes."""
    longest = max(map(len, pieces), default=0)
    unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
    scores, counts, before = [0.0], [0], ""
    for word in words:
        shared = shared_prefix(before, word)
        del scores[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None and scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if word[end - 1] not in pieces and scores[end - 1] + unknown > best:
                best, count = scores[end - 1] + unknown, counts[end - 1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        before = word
        yield word, counts[-1]


def document_counter(pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, distinct = utf8(batch.column(1)), set()
            for text in texts:
                distinct.update(text.split())
            marked = sorted(SPACE + word.decode() for word in distinct)
            known = {word[1:].encode(): n for word, n in count_pieces(marked, pieces.value)}
            n_words, n_tokens = [], []
            for text in texts:
                words = text.split()
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_words", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, pieces: dict[str, float] | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words`` and ``n_tokens`` of the whole text.

    Words are separated by ASCII white space, which has no tokens of its own.
    Null and empty texts have none. ``pieces`` defaults to the ranked vocabulary
    in the folder that TOKENIZER_DIR names.
    """
    if pieces is None:
        pieces = ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, whatever the corpus
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col)).mapInArrow(document_counter(shared), f"id {kind}, n_words long, n_tokens long")
            .withColumnRenamed("id", id_col))
