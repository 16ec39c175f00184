"""Finding benchmark items in documents, as plain column expressions.

A document can only hold a near copy of an item where it shares a five-word
shingle with it. Each shared shingle proposes one window: as many words as the
item has, aligned with the shingle's place in the item. Windows and items get
64-bit SimHash fingerprints. A fingerprint is cut into one block more than the
search radius, so any two within the radius agree in a block, and an equality
join on blocks finds them all. What it finds is decided by exact similarity of
the weighted shingles. No Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.tables import saved

SHINGLE_WORDS = 5
THRESHOLD_PCT = 75
RADIUS = 23
"""Fingerprints of texts at the threshold differ in 11 of 64 bits on average; this is four deviations more."""
MAX_BROADCAST_SHINGLES = 1_000_000
"""More benchmark shingles or windows than this, about 40 MB, are joined by shuffling, not sent to every task."""
_BITS = 64


def _words(text: str) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), capitals, capitals.lower())
    return F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingle(words: Column, at: Column) -> Column:
    """Hash of the shingle that begins at word ``at``; a shorter text is one shingle."""
    return F.xxhash64(F.slice(words, at + 1, SHINGLE_WORDS))


def _shingles(words: Column) -> Column:
    """Places and hashes of a word sequence's shingles."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), last))
    return F.transform(places, lambda i: F.struct(i.alias("place"), _shingle(words, i).alias("shingle")))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group: every shingle votes on every bit with its number of occurrences."""
    spread = F.xxhash64("shingle")
    votes = [F.sum(F.when(F.getbit(spread, F.lit(i)) == 1, F.col("n")).otherwise(-F.col("n"))).alias(f"b{i}")
             for i in range(_BITS)]
    mark = F.lit(0).cast("long")
    for i in range(_BITS):
        mark = mark.bitwiseOR(F.when(F.col(f"b{i}") > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return shingles.groupBy(*keys).agg(*votes).select(*keys, mark.alias("mark"))


def _blocks(mark: Column) -> Column:
    """The fingerprint in ``RADIUS + 1`` numbered blocks."""
    edges = [_BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("bits"))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))]))


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", threshold: int = THRESHOLD_PCT) -> DataFrame:
    """One row for each document and benchmark item found in it, with the best window's start word and similarity.

    A window holds an item if their 5-word shingles, counted with repeats and
    with ASCII capitals as small letters, have a weighted Jaccard similarity of
    ``threshold`` percent or more. Items under five words count as one shingle
    and are found where a document consists of them alone. Null and blank texts
    hold nothing. Repeated document rows give one result; documents with a null
    key are reported under null; other columns are not read.
    """
    items = items.select(F.col(item_key).alias("item"), _words(item_text).alias("words")).where(F.size("words") > 0)
    items = saved(items.dropDuplicates(["item", "words"]).withColumns(
        {"item_row": F.xxhash64("item", "words"), "n_words": F.size("words")}), "items")
    grams = items.select("item_row", "n_words", F.explode(_shingles(F.col("words"))).alias("own")).select(
        "item_row", "n_words", "own.*")

    # Inside a struct, a null key joins like any other.
    docs = docs.select(F.struct(F.col(key).alias("key")).alias("doc"), F.col(text).alias("text"))
    # Only hits leave this scan; the texts are read again for the documents that have any.
    words = docs.select("doc", _words("text").alias("words"))
    seeds = words.select("doc", F.size("words").alias("size"), F.explode(_shingles(F.col("words"))).alias("own"))
    seeds = seeds.select("doc", "size", F.col("own.place").alias("at"), F.col("own.shingle").alias("shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("size") - F.col("n_words")))
    few = grams.count() <= MAX_BROADCAST_SHINGLES
    windows = seeds.join(F.broadcast(grams) if few else grams, "shingle")
    # A text shorter than the item is a window as a whole.
    held = F.least("n_words", "size").alias("held")
    windows = saved(windows.select("doc", "item_row", "n_words", start.alias("start"), held).distinct(), "windows")

    places = windows.groupBy("doc").agg(F.collect_set(F.struct("start", "n_words", "held")).alias("places"))
    few = windows.count() <= MAX_BROADCAST_SHINGLES
    cut = docs.join(F.broadcast(places) if few else places, "doc").withColumn("words", _words("text"))
    cut = cut.select("doc", "words", F.explode("places").alias("window")).select(
        "doc", "window.*", F.slice("words", F.col("window.start") + 1, F.col("window.n_words")).alias("words"))
    window_keys = ["doc", "start", "n_words", "held"]
    own = cut.select(*window_keys, F.explode(_shingles(F.col("words"))["shingle"]).alias("shingle"))
    own = saved(own.groupBy(*window_keys, "shingle").agg(F.count("*").alias("n")), "window-shingles")
    weights = grams.groupBy("item_row", "n_words", "shingle").agg(F.count("*").alias("n"))

    left = _fingerprints(own, window_keys)
    right = _fingerprints(weights, ["item_row", "n_words"]).withColumnRenamed("mark", "item_mark")
    near = (left.withColumn("block", _blocks(F.col("mark")))
            .join(right.withColumn("block", _blocks(F.col("item_mark"))), ["n_words", "block"])
            .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
            .select(*window_keys, "item_row").distinct())

    shared = (near.join(own, window_keys).join(weights.withColumnRenamed("n", "m"), ["item_row", "n_words", "shingle"])
              .groupBy(*window_keys, "item_row").agg(F.sum(F.least("n", "m")).alias("shared")))
    total = sum(F.greatest(F.col(n) - SHINGLE_WORDS + 1, F.lit(1)) for n in ("n_words", "held"))
    found = shared.withColumn("similarity", F.col("shared") / (total - F.col("shared")))
    found = found.where(100 * F.col("shared") >= threshold * (total - F.col("shared")))
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    return (found.join(items.select("item_row", "item"), "item_row").groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc.key").alias(key), F.col("item").alias("item_id"), F.col("best.start").alias("first_word"),
                    F.col("best.similarity").alias("similarity")))
