"""Aligned tokens against a plain walk over the libraries' own output."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyflow.llm import alignment

TEXTS = [
    None, "", " ", "Hello, World's end", "Hello, world", " two  spaces\n\n\ttabs ", "naïve 漢字 한국어 😀👍🏽 १२३", "<s> </s> <unk> <|endoftext|> <0x41>",
    "a ▁ b", "▁", "\x00x\x85", "ab" * 3001, "Hello, World's end", "don't  stop\r\n" * 500, "é é ﬁ",
]


def test_alignment_matches_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 50)
    monkeypatch.setattr(alignment, "BRANCHES", 2)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_MODEL)]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=paths[1])
    letters = {letter: value for value, letter in enumerate(alignment.byte_letters())}
    groups = []
    for text in TEXTS:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in (second.encode(text) if text else []) for p in [second.id_to_piece(i)]]
        own = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            left, right, la, lb = [], [], 0, 0
            while a or b:
                if la <= lb:
                    i, token = a.pop(0)
                    left.append(i)
                    la += len(token)
                else:
                    i, token = b.pop(0)
                    right.append(i)
                    lb += len(token)
                if la == lb:
                    own.append((left, right))
                    left, right = [], []
        groups.append(own)
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    comma = lambda ids: ",".join(map(str, ids))
    expected = {
        i: (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in own),
            sum(counts[a[-1], b[-1]] for a, b in own), ";".join(f"{comma(a)}|{comma(b)}" for a, b in own),
        )
        for i, own in enumerate(groups)
    }
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(TEXTS)], "text string, doc_id long, groups string").repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align(spark, docs, *paths).collect()} == expected
    assert not groups[0] and not groups[8] and len(groups[3]) > 3
    assert alignment.align(spark, docs.limit(0), *paths).count() == 0


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(2).integers(0, 2**63, 10_000).astype(np.uint64)
    places = alignment.PairHash(keys)
    assert sorted(places.find(keys)) == list(range(len(keys)))
    assert len(places.find(keys[:0])) == 0
    with pytest.raises(KeyError):
        places.find(keys + np.uint64(1))
