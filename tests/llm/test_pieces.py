"""Splits against a plain search over all splits, and exact round trips of odd texts."""

import os
import random

import numpy as np
import pytest

from tradecast.llm.pieces import MARKER, Coder, Vocabulary, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def small(words, seed=1):
    rng = random.Random(seed)
    scores = np.array([0.0] * 256 + [-rng.random() * 5 - 1 for _ in words])
    return Vocabulary({w: 256 + i for i, w in enumerate(words)}, scores, np.arange(256))


def best_score(vocabulary, text, unknown):
    text = text.replace(MARKER, "\0").replace(" ", MARKER)
    best = [0.0] + [-1e18] * len(text)
    for i in range(len(text)):
        if text[i] not in vocabulary.pieces:
            best[i + 1] = max(best[i + 1], best[i] + unknown)
        for piece, number in vocabulary.pieces.items():
            if text.startswith(piece, i):
                best[i + len(piece)] = max(best[i + len(piece)], best[i] + vocabulary.scores[number])
    return best[-1]


@pytest.mark.parametrize("words", [
    ["a", "b", "ab", "ba", "aab", MARKER, MARKER + "a", MARKER * 2, "é", "éa"],
    ["ab", "b" + MARKER + "a", "aba", MARKER + "ab"],
])
def test_best_split_and_round_trip(words):
    vocabulary, rng = small(words), random.Random(3)
    coder = Coder(vocabulary)
    texts = ["", " ", "  ", "\n", MARKER, "a" * 700, "漢😀"]
    texts += ["".join(rng.choices("aaabbé \n" + MARKER, k=rng.randrange(1, 60))) for _ in range(300)]
    tokens, bounds = coder.encode(texts)
    assert coder.decode(tokens, bounds).to_pylist() == texts
    for text, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
        own = tokens[low:high]
        n_bytes = int((own < 256).sum())
        lone = [c for c in " " * bool(text) + text if c.replace(" ", MARKER) not in vocabulary.pieces or c == MARKER]
        score = vocabulary.scores[own[own >= 256]].sum()
        if n_bytes == sum(len(c.encode()) for c in lone):
            score += coder.unknown * len(lone)
            assert np.isclose(score, best_score(vocabulary, " " + text if text else "", coder.unknown))
        else:
            assert n_bytes < sum(len(c.encode()) for c in lone)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file")
def test_table_with_a_public_vocabulary(spark):
    texts = [None, "", "Hello  world \n\tß 漢字 " + MARKER, " lead", "x" * 5000, "again", "again"]
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    vocabulary = Vocabulary.load(MODEL)
    encoded = encode_pieces(docs, vocabulary)
    got = {r.doc_id: r for r in decode_pieces(encoded, vocabulary).collect()}
    assert [got[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    assert 0 < len(got[5].pieces) < 5 and got[5].pieces == got[6].pieces and got[0].pieces == []
    assert encode_pieces(docs.limit(0), vocabulary).count() == 0
