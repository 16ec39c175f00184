"""Marginals against a sum over all state sequences, and held-out accuracy on texts made up for the test."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tradecast.llm.toxicity import FIRST, _marginals, fit, score_toxicity, train


def test_marginals_match_all_sequences():
    rng = np.random.default_rng(0)
    change, chains = rng.normal(size=(2, 2)), np.array([0, 1, 7, 10])
    odds = rng.normal(size=10) * 2
    got = _marginals(odds, chains, change)[2]
    for low, high in itertools.pairwise(chains):
        total = np.zeros(high - low + 1)
        for states in itertools.product((0, 1), repeat=high - low):
            weight = np.exp(sum(change[a, b] for a, b in itertools.pairwise(states)) + (odds[low:high] * states).sum()
                            + FIRST * states[0])
            total += weight * np.array([*states, 1])
        assert np.allclose(got[low:high], total[:-1] / total[-1])


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 60))]
        toxic = i % 4 == 0
        for _ in range(rng.randrange(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["badword", f"grum{rng.randrange(10**5)}"]))
        rows.append((i, " ".join(words) + ".", int(toxic)))
    return rows


def test_held_out_accuracy_and_spans(spark):
    rows = made_up(600, 1)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").where("doc_id < 400"))
    docs = frame.selectExpr("doc_id", "text", "toxic as score").unionByName(
        spark.createDataFrame([(None, None, 0), (1000, "", 0), (1001, "é badword\nx", 0)], "doc_id long, text string, score int"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum((got[i].score >= 0.5) == bool(t) for i, _, t in rows[400:])
    assert right >= 196
    assert got[None].score == got[1000].score < 0.5 and got[1000].spans == []
    assert any(s.start <= 2 and s.end >= 9 for s in got[1001].spans)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_one_kind_of_label_only():
    assert fit(pa.array(["a b", None]), np.array([False, False])).score[1] == 0.0
    assert fit(pa.array([], pa.string()), np.array([])).score[1] == 0.0
