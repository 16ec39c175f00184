"""Groups of similar texts against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest

from tradecast.llm.graph import components
from tradecast.llm.jaccard import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def plain(rows):
    sets = [(k, shingles(t)) for k, t in rows]
    group = {k: k for k, _ in sets}
    root = lambda k: k if group[k] == k else root(group[k])
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: (len(s), root(k)) for k, s in sets}


def near_copies():
    rng = random.Random(11)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "A b c d e", "a b c d e", "é"]
    passage = " ".join(f"p{rng.randrange(99)}" for _ in range(60))
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 30, 120]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 18)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randrange(3) :]))
    texts += [" ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.choice([5, 12, 200]))) + " " + passage for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_match_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(k, t, "n") for k, t in rows], "doc_id long, text string, node string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in similar_groups(docs).collect()}
    assert got == plain(rows)


def test_empty_table_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert similar_groups(docs.limit(0)).count() == 0
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == [(4, 2, 4), (None, 0, None), (None, 2, 4)]


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 120), rng.randrange(50, 120)) for _ in range(40)]
    group = {n: n for e in links for n in e}
    for _ in range(130):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in group} == group
