"""Repetition measures against a plain count, on texts made up for the test."""

import random
import re
from collections import Counter

from tradecast.llm.quality import keep_good, quality_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = set()
    for i in range(len(words) - 4):
        if windows[tuple(words[i : i + 5])] > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def odd_texts():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "Ab", "ab", "x|y", "漢字", "#"])
    texts = [None, "", " ", "\n\n", "one", "a b c\x1cd", "same line here\n" * 9, "\n a b\n a b\na b", "x" * 3_000_000]
    for n in (4, 5, 9, 10, 11, 40, 200, 3000):
        texts += [rng.choice([" ", "\n", "\t "]).join(word() for _ in range(n)) for _ in range(6)]
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (12, 500)]
    return texts + texts[-1:]


def test_measures_match_a_plain_count(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r[0]: r for r in quality_measures(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == plain(text), text and text[:80]
        assert not (got[i].base_failed and got[i].kept)
    assert got[len(texts) - 1].kept and got[len(texts) - 3].kept
    assert not got[6].kept


def test_kept_documents_carry_all_columns(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(None, good, None), (2, None, 1), (3, "again and " * 20, 2)],
                                 "doc_id long, text string, n_words int")
    assert [tuple(r) for r in keep_good(docs).collect()] == [(None, good, None)]
    assert keep_good(docs.limit(0)).count() == 0
