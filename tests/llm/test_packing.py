"""Packed sequences hold every token once and the sources in their shares."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm import packing

LENGTH = 64


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["The", "cat.", "don't", "x\0y", "é́", "42", "<|endoftext|>", "a\x1cb"]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 60)), f"s{min(i % 5, 2)}") for i in range(200)]
    odd = [(200, None, "s0"), (201, "", None), (202, " \t\n", None), (203, text(3000), "rare"), (203, text(5), "s1"), (None, "one", "s1")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, source string").repartition(4)


@pytest.mark.parametrize("targets", [None, {"s0": 3.0, "s1": 1.0}])
def test_sequences_hold_every_token_once(docs, targets):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    want = sorted((str(r.doc_id), np.array(model.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())
                  for r in docs.collect())
    pieces = packing.pack_documents(docs, targets, length=LENGTH).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    fills = []
    for number in range(len(sequences)):
        end = 0
        for offset, n in sorted(sequences[number]):
            assert offset == end
            end += n
        fills.append(end)
    total = sum(len(ids) // 4 for _, ids in want)
    full = total // LENGTH
    assert sum(fills) == total and fills[:full] == [LENGTH] * full and all(n & (n - 1) == 0 for n in fills[full:])
    assert sorted((str(doc), b"".join(ids for _, ids in sorted(own))) for (doc, _), own in texts.items()) == want


def test_sources_keep_their_shares_until_one_runs_out(docs):
    source = {r.doc_id: r.source for r in docs.where("doc_id < 200").collect()}
    held = defaultdict(lambda: defaultdict(int))
    for p in packing.pack_documents(docs.where("doc_id < 200"), {"s0": 3.0, "s1": 1.0}, length=LENGTH).collect():
        held[p.sequence_id][source[p.doc_id]] += p.length
    shares = [held[i]["s0"] / LENGTH for i in range(20)]
    assert all(abs(share - 0.75) < 0.05 for share in shares), shares


def test_no_documents(docs):
    assert packing.pack_documents(docs.limit(0)).isEmpty()
