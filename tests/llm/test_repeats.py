"""Removed bytes against a count of all strings of the length, on texts made up for the test."""

import random
from collections import Counter

import pytest

from tradecast.llm import repeats
from tradecast.llm.repeats import open_prefixes, remove_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)),
                    bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("length", [1, 3, 7])
def test_common_stretches_of_pieces(length):
    rng = random.Random(length)
    pieces = [bytes(rng.choices(b"abc", k=rng.randrange(length, 30))) for _ in range(20)]
    seen = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
    for p, got in zip(pieces, open_prefixes(pieces, length), strict=True):
        assert got.tolist() == [seen[p[i : i + length]] > 1 for i in range(len(p) - length + 1)]


@pytest.mark.parametrize("length", [40, 200])
def test_removed_bytes(spark, length):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [text(rng.randrange(length - 5, 3 * length)) for _ in range(6)]
    texts = [None, "", "x", "a" * 900, "ab" * 300, "ab" * 70, text(50), shared[0], shared[0]]
    for _ in range(60):
        parts = [text(rng.randrange(0, 300)) for _ in range(3)]
        texts.append(parts[0] + rng.choice(shared)[rng.randrange(9) :] + parts[1] + rng.choice(["", *shared]) + parts[2])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_short_text_that_repeats_within_itself(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    texts = [chr(65 + i) * n for i, n in enumerate((199, 200, 201, 240, 300, 367, 368, 369))]
    texts += [(text(period) * 400)[:n] for period in (2, 7, 60, 100, 168, 169) for n in (period + 199, period + 200, 368)]
    texts += [text(150) + chr(48 + i) * n + text(150) for i, n in enumerate((201, 230, 300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 200)


def test_equal_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "é" * 150)] * 2, "doc_id long, text string")
    assert [(r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()] == [(300, 300)] * 2
    assert remove_repeats(docs.limit(0)).count() == 0


def test_unique_text_is_not_stored(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "".join(rng.choices("abcdefgh", k=3000))) for i in range(20)], "doc_id long, text string")
    stored, keep = [], repeats.saved
    monkeypatch.setattr(repeats, "saved", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0] * 20
    assert stored and sum(t.count() for t in stored) == 0
