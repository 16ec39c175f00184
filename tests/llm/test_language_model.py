"""The backoff model sums to one in every context and scores texts as its tables say."""

import math
import random
from pathlib import Path

import pytest

from tradecast.llm import language_model
from tradecast.llm.language_model import END, START, discounts, score_texts, train
from tradecast.session import work_root


def test_probabilities_sum_to_one_and_scores_follow(spark):
    rng = random.Random(1)
    make = lambda: " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(1, 40)))
    rows = [(i, make()) for i in range(200)] + [(200, None), (201, ""), (202, "W1 never-seen w2"), (202, "W1 never-seen w2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as score")
    model = train(docs.where("doc_id < 150"))
    words = {r.word: (r.p, r.c) for r in model.words.collect()}
    pairs = {(r.context, r.word): r.p for r in model.pairs.collect()}
    assert math.isclose(sum(p for p, _ in words.values()) + model.unknown, 1) and 0 < model.unknown < 1
    for r in model.contexts.collect():
        seen = {w: p for (c, w), p in pairs.items() if c == r.context}
        rest = model.unknown + sum(p for w, (p, _) in words.items() if w not in seen)
        assert math.isclose(sum(seen.values()) + r.weight * rest, 1)
    got = [r for r in score_texts(docs, model).collect()]
    assert len(got) == len(rows) and all(r.score < 0 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[200].n_tokens, by_id[202].n_tokens, by_id[202].n_known) == (1, 4, 3)
    n, v = model.tokens, model.distinct
    assert n == sum(len(t.split()) + 1 for _, t in rows[:150])
    assert math.isclose(by_id[201].base_score, math.log10((150 + 0.5) / (n + 0.5 * (v + 1))))
    held = [r for r in got if 150 <= r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.1
    assert score_texts(docs.limit(0), model).count() == 0


def test_scores_come_from_the_tables_and_take_little_room(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 5000)
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 20000)
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(3000)}" for _ in range(400)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = Path(work_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in root.glob("tradecast/llm/**/*.parquet"))
    before = size()
    model = train(docs.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in score_texts(docs, model).collect()}
    # Nearly every pair is a new one; a stored row for each would take several times the texts.
    assert size() - before < 2 * sum(map(len, texts))

    pairs = {(r.context, r.word): r.p for r in model.pairs.collect()}
    weights = {r.context: r.weight for r in model.contexts.collect()}
    alone = {r.word: r.p for r in model.words.collect()}
    tokens = language_model._pair_rows(docs.where("doc_id = 250"), "text").collect()
    assert {START} <= {r.context for r in tokens} and {END} <= {r.word for r in tokens}
    chance = lambda r: pairs.get((r.context, r.word)) or weights.get(r.context, 1) * alone.get(r.word, model.unknown)
    assert math.isclose(scores[250], sum(r.c * math.log10(chance(r)) for r in tokens))


@pytest.mark.parametrize("spectrum", [{}, {1: 5}, {r: 1000 // r**2 for r in range(1, 9)}, {r: 7 for r in range(1, 9)}])
def test_discounts_leave_something(spectrum):
    assert all(0 < d < 1 for d in discounts(spectrum))
