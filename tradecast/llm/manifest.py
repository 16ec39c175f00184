"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Each row has a digest. Rows are grouped into trees, such as one for each language,
and ordered by key within them. Every eight consecutive nodes become one, by
hashing their digests, until one is left; the trees' tops form a tree of the same
kind. Nodes are stored by content: digest to children. Proofs are made from the root
down: the digits of a row's rank, to base eight, name the child to go to, and
the other children are collected. Rows that share a way share its steps. Read
backwards, the collected digests lead from the row to the root.

Texts are read once and never moved; only digests are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.tables import saved

WIDTH = 8
_BITS = 3
_DEEPEST = 20


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of the values as text, each after its UTF-8 length and a colon; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Manifest:
    """``leaves``: tree, height, rank, digest and carried columns; ``nodes``: digest, children."""

    leaves: DataFrame
    tops: DataFrame
    nodes: DataFrame
    root: str | None
    height: int
    deepest: int


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """Rows with their ``rank`` by key within the tree, and the ``height`` of that tree.

    Sorted once over the cluster. A task's rows of one tree follow those of the
    tasks before it, so counts per task and tree give every rank, however large a tree is.
    """
    ordered = saved(rows.orderBy(F.col("tree").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest")
                    .withColumn("at", F.monotonically_increasing_id()), f"{name}-leaves")
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    counts = (ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("at").alias("n"))
              .selectExpr("tree as t", "task as k", "coalesce(sum(n) over (partition by tree order by task rows between "
                          "unbounded preceding and 1 preceding), 0) - first as shift", "sum(n) over (partition by tree) as n"))
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(_DEEPEST)), lambda k: F.pow(F.lit(float(WIDTH)), k) < F.col("n")))
    return (ordered.join(counts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("task") == F.col("k")))
            .withColumns({"rank": F.col("at") + F.col("shift"), "height": height}).drop("at", "task", "t", "k", "shift", "n"))


def _grow(leaves: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame], int]:
    """The top of every tree, the stored nodes of each level, and the greatest height."""
    deepest = leaves.agg(F.max("height")).first()[0] or 0
    level = leaves.select("tree", "height", "rank", "digest")
    tops, stored = level.where("height = 0"), []
    for k in range(1, deepest + 1):
        child = F.struct(F.col("rank"), F.col("digest"))
        children = F.transform(F.array_sort(F.collect_list(child)), lambda c: c["digest"])
        level = (level.where(F.col("height") >= k).groupBy("tree", "height", F.shiftright("rank", _BITS).alias("above"))
                 .agg(children.alias("children")).withColumnRenamed("above", "rank")
                 .withColumn("digest", digest(F.array_join("children", ""))))
        level = saved(level, f"{name}-level-{k}")
        stored.append(level.select("digest", "children"))
        tops = tops.unionByName(level.where(F.col("height") == k).drop("children"))
    return tops, stored, deepest


def build_manifest(rows: DataFrame, tree: str, key: str, own: Column, carried: Sequence[str] = ()) -> Manifest:
    """The manifest of all rows, with ``own`` as the digest of each.

    A null tree or key counts as a value of its own and comes first. Repeated keys are
    ordered by digest, so equal rows may change places without effect. ``carried``
    columns stay with the leaves. An empty table has no root.
    """
    given = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), own.alias("digest"), *carried)
    leaves = _ranked(given, "row")
    tops, nodes, deepest = _grow(leaves, "row")
    upper = _ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.col("height").alias("below")),
                    "tree")
    root, above, height = _grow(upper, "tree")
    found = root.first()
    records = None
    for part in nodes + above:
        records = part if records is None else records.unionByName(part)
    if records is None:
        records = given.limit(0).select("digest", F.array("digest").alias("children"))
    return Manifest(leaves, upper, records, found and found["digest"], height, deepest)


def _others(children: Column, chosen: Column) -> Column:
    """Digests before and after the chosen child, each side joined."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), chosen), "").alias("before"),
                    F.array_join(F.slice(children, chosen + 2, F.lit(WIDTH)), "").alias("after"))


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Every leaf with ``subroot``, ``root`` and ``path``: the digests beside its way up, nearest first.

    With ``wanted``, some rows of ``manifest.leaves``, only the ways to those are followed.
    """
    leaves = manifest.leaves if wanted is None else wanted
    # Equal content has one record, wherever it stands.
    records = manifest.nodes.groupBy(F.col("digest").alias("address")).agg(F.first("children").alias("children"))
    no_way = F.array().cast("array<struct<before:string,after:string>>")

    def descend(places: DataFrame, moving: Column) -> DataFrame:
        asked = places.withColumn("ask", F.when(moving, F.col("digest"))).join(records, F.col("ask") == F.col("address"), "left")
        stays = F.col("children").isNull()
        held = [c for c in places.columns if c not in ("digest", "rank", "path")]
        split = asked.select(*held, "rank", "path", "children", stays.alias("stays"),
                             F.posexplode(F.when(stays, F.array("digest")).otherwise(F.col("children"))).alias("digit", "digest"))
        return split.select(
            *held, "digest", F.when(F.col("stays"), F.col("rank")).otherwise(F.col("rank") * WIDTH + F.col("digit")).alias("rank"),
            F.when(F.col("stays"), F.col("path"))
            .otherwise(F.concat("path", F.array(_others(F.col("children"), F.col("digit"))))).alias("path"))

    places = leaves.sparkSession.range(1 if manifest.root else 0).select(
        F.lit(manifest.root).alias("digest"), F.lit(0).cast("long").alias("rank"), no_way.alias("path"))
    for _ in range(manifest.height):
        places = descend(places, F.lit(True))
    trees = manifest.tops.select(F.col("key").alias("tree"), F.col("below").alias("height"), F.col("rank").alias("place"))
    places = (places.join(trees, F.col("rank") == F.col("place")).drop("place")
              .withColumns({"rank": F.lit(0).cast("long"), "subroot": F.col("digest")}))
    for level in range(manifest.deepest, 1, -1):
        if wanted is not None:
            ways = leaves.select(F.col("tree").alias("t"), F.shiftright("rank", _BITS * level).alias("r")).distinct()
            places = places.join(ways, F.col("tree").eqNullSafe(F.col("t"))
                                 & ((F.col("rank") == F.col("r")) | (F.col("height") < level)), "left_semi")
        places = descend(places, F.col("height") >= level)
    last = places.join(records, F.when(F.col("height") > 0, F.col("digest")) == F.col("address"), "left").select(
        F.col("tree").alias("t"), F.col("rank").alias("r"), "subroot", "path", "children")
    digit = F.pmod("rank", F.lit(WIDTH)).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.concat("path", F.array(_others(F.col("children"), digit))))
    return (leaves.join(last, F.col("tree").eqNullSafe(F.col("t")) & (F.shiftright("rank", _BITS) == F.col("r")))
            .select(*leaves.columns, "subroot", F.lit(manifest.root).alias("root"), F.reverse(path).alias("path")))


def fold(own: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to; another one if either was changed."""
    return F.aggregate(path, own, lambda done, beside: digest(beside["before"], done, beside["after"]))
