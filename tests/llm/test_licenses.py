"""Licence phrases against a plain search, and rule matches on statements made up for the test."""

import random
import re

import pytest

from tradecast.llm.licenses import PHRASES, find_licenses, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [i for i in range(len(words)) for p in PHRASES if words[i : i + len(p.split())] == p.split()]
    labels = sorted({v for p, v in PHRASES.items() for i in at if words[i : i + len(p.split())] == p.split()})
    return len(words), len(at), min(at, default=None), max(at, default=None), labels


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["cc", "CC", "by", "by-nc", "general", "Public", "license", "all", "rights", "reserved", "é", "İ", "K", "7", "x"]
    texts = [None, "", "--", "cc by", "CC-BY cc by cc by", "All rights reserved."]
    texts += [rng.choice([" ", ". ", "\n"]).join(rng.choices(parts, k=rng.choice([3, 20, 400]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_licenses(docs).collect():
        p = r.phrases
        assert (r.n_words, p.n, p.first, p.last, sorted(p.labels)) == plain(texts[r.doc_id]), texts[r.doc_id]


@pytest.fixture(scope="module")
def matched(spark):
    def run(texts):
        docs = spark.createDataFrame([(i, t, "m") for i, t in enumerate(texts)], "doc_id long, text string, words string")
        rows = sorted(find_licenses(docs).collect(), key=lambda r: r.doc_id)
        return [[(m.label, m.start, m.end) for m in r.matches] for r in rows]
    return run


def test_longest_rule_wins_and_contained_ones_are_dropped(matched):
    got = matched([
        "Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License, version 3 applies",
        "Licensed under CC BY-NC 4.0.", "apache license apache license 2.0 mit license",
        "Creative Commons Attribution-ShareAlike 4.0 International", "nothing here", None,
    ])
    assert got == [
        [("apache-2.0", 3, 8)], [("lgpl-3.0", 0, 7)], [("cc-by-nc-4.0", 2, 7)],
        [("apache", 0, 2), ("apache-2.0", 2, 6), ("mit", 6, 8)], [("cc-by-sa-4.0", 0, 7)], [], [],
    ]


def test_every_rule_compiles():
    rules = signature_rules()
    assert len(rules) > 150
    for opening, rest, _, sure in rules:
        re.compile(opening + rest)
        assert 0 < sure <= 1 and opening == opening.lower()
