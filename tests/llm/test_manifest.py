"""Roots, proofs and verdicts of the manifest equal those of a plain tree built in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tradecast.llm import jobs
from tradecast.llm.manifest import build_manifest, fold, prove, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, rank int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(level):
    """The top, and for each leaf the digests before and after it on every level."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, a in enumerate(at):
            low = a // 8 * 8
            ways[i].append(("".join(level[low:a]), "".join(level[a + 1 : low + 8])))
        level = [h(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [a // 8 for a in at]
    return level[0], ways


def expected(rows):
    """doc_id, leaf, subroot, root, proof, folded root and verdict of every (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in langs]
    built = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([top for top, _ in built])
    for group, (top, ways), above in zip(groups, built, upper, strict=True):
        for row, way in zip(group, ways, strict=True):
            text = row[4]
            if row[0] is not None and text and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf((*row[:4], text))
            for before, after in way + above:
                folded = h(before, folded, after)
            yield row[0], leaf(row), top, root, h(*[b + a for b, a in way + above]), folded, folded == root


def key(row):
    return tuple(map(str, row))


def check(spark, tmp_path, rows):
    path = str(tmp_path)
    spark.createDataFrame([(d, t, g, s, n, 7) for d, s, g, n, t in rows], SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    got = [tuple(r) for r in jobs.verify_manifest(spark, path).collect()]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_matches_a_tree_in_memory(spark, tmp_path):
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "é": 64, "z": 65}
    rows = [(100 * i + k, "web" if i % 3 else None, lang, i if i % 5 else None, [None, "", "Größe A", "abc", "X" * 5000][i % 5])
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, None, "en", None, None)] * 20 + [(7, "s", "de", 1, "Same")] * 3 + [(7, "s", "de", 1, "other")]
    check(spark, tmp_path, rows)


@pytest.mark.parametrize("n", [1, 2, 12])
def test_few_rows_and_many_trees(spark, tmp_path, n):
    check(spark, tmp_path, [(i, "s", f"l{i}", 1, "Text") for i in range(n)])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.verify_manifest(spark, str(tmp_path)).count() == 0


def test_proofs_of_wanted_rows_only(spark):
    rows = spark.range(700).select("id", F.pmod("id", F.lit(3)).cast("string").alias("kind"))
    manifest = build_manifest(rows, "kind", "id", row_digest([F.col("id")]))
    every = {r["key"]: r for r in prove(manifest).collect()}
    some = prove(manifest, manifest.leaves.where("key in (0, 350, 699)")).withColumn("folded", fold(F.col("digest"), F.col("path")))
    found = some.collect()
    assert len(every) == 700 and sorted(r["key"] for r in found) == [0, 350, 699]
    assert all(r["folded"] == manifest.root and r["path"] == every[r["key"]]["path"] for r in found)
