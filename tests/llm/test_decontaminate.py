"""Benchmark items found in documents against a search over all windows, on texts made up for the test."""

import random
import re
from collections import Counter

from tradecast.llm.decontaminate import contaminated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def plain(docs, items):
    split = lambda t: WORD.findall((t or "").lower())
    out = set()
    for d, text in docs:
        words = split(text)
        for i, item in items:
            own = split(item)
            for at in range(max(1, len(words) - len(own) + 1) if own else 0):
                x, y = shingles(words[at : at + len(own)]), shingles(own)
                if 100 * (x & y).total() >= 75 * (x | y).total() and (len(own) >= 5 or words == own):
                    out.add((d, i))
    return out


def test_found_items_match_a_search_over_all_windows(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 6, rng.randrange(7, 60)])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, items[0][1]), (33, "only three words"), (34, "a b a b a b a b a b a b")]
    docs = [(0, None), (1, ""), (2, "only three words"), (3, "Only  Three\nwords"), (4, "x a b a b a b a b a b a b a b y")]
    for n in range(5, 150):
        copy = WORD.findall(items[rng.randrange(30)][1])
        for _ in range(rng.randrange(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        around = [word() for _ in range(rng.choice([0, 3, 100]))]
        if n % 5 == 0:
            copy, around = copy[: len(copy) - rng.randrange(1 + len(copy) // 4)], []
        at = rng.randrange(len(around) + 1)
        docs.append((n, "  ".join(around[:at] + [w.upper() for w in copy] + around[at:])))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "2 as item"),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == plain(docs, items)


def test_empty_tables_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h")] * 2, "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c d e f g h")], "item_id long, text string")
    assert [tuple(r) for r in contaminated(docs, items).collect()] == [(None, None, 0, 1.0)]
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
