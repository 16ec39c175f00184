"""Exact Jaccard join of documents on their word shingles.

Documents with equal shingle sets form one node. Two sets as similar as the
threshold share a shingle among the first few of each, in any fixed order, so
only those are indexed, rare ones first. The index is used in two turns:

1. Every node is compared with one hub of its index lists, twice over, each time
   with another. The hub is the set with the fewest rare shingles, which is the
   one that the others were copied from, if it is there. Nodes that a hub links are
   in one component, which answers their comparisons with each other.
2. Only nodes of different components meet again, and only where list position
   and set size still allow a link.

So a large group of near copies costs a few comparisons for each member, not
one for each pair, and no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradecast.llm.graph import components
from tradecast.llm.tables import saved, small_batches
from tradecast.llm.words import mix, shingle_sets, words_of

THRESHOLD_PCT = 75
SHINGLE_WORDS = 5
HUB_TURNS = 2
COUNTERS = 1 << 20
"""Size of the shared frequency table; it only orders shingles, so collisions cost speed and no link."""
_SLICE = 1 << 14


def _node(shingles: np.ndarray) -> int:
    """A 63-bit name of a shingle set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(total) >> np.uint64(1)) | 1


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def _slices(counts: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A counter table as rows of a slice number and its counts."""
    for low in range(0, COUNTERS, _SLICE):
        part = counts[low : low + _SLICE]
        if part.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([low // _SLICE], pa.int32()), pa.array([part.astype("<i8").tobytes()], pa.binary())], names)


def _merged(parts: DataFrame) -> np.ndarray:
    """The sum of many counter tables: 8 MB at the driver, whatever the number of documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                own = np.frombuffer(data, "<i8")
                totals[number] = totals[number] + own if number in totals else own
        for number, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    out = np.zeros(COUNTERS, np.int64)
    for row in parts.repartition("slice").mapInArrow(add, "slice int, counts binary").collect():
        out[row[0] * _SLICE : (row[0] + 1) * _SLICE] += np.frombuffer(row[1], "<i8")
    return out


def shingle_nodes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's node and set size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = [], []
            for words in words_of(batch.column(1)):
                for found in shingle_sets(words, SHINGLE_WORDS):
                    nodes.append(_node(found))
                    sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())], [key, "node", "size"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, node long, size long")


def _frequencies(docs: DataFrame, text: str) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in words_of(batch.column(0)):
                sets = list(shingle_sets(words, SHINGLE_WORDS))
                counts += np.bincount(_slot(np.concatenate(sets)), minlength=COUNTERS)
        yield from _slices(counts, ["slice", "counts"])

    return _merged(docs.select(text).mapInArrow(run, "slice int, counts binary"))


def _postings(docs: DataFrame, text: str, counts: np.ndarray, threshold: int) -> DataFrame:
    """The index: shingle, node, set size and position, for the first shingles of every set."""
    rank = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    names = ["shingle", "node", "size", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for words in words_of(batch.column(0)):
                shingles, nodes, sizes = [], [], []
                for found in shingle_sets(words, SHINGLE_WORDS):
                    node = _node(found)
                    if not node or node in done:
                        continue
                    done.add(node)
                    first = len(found) - math.ceil(threshold * len(found) / 100) + 1
                    order = np.argsort(rank[_slot(found)], kind="stable")[:first]
                    shingles.append(found[order].view(np.int64))
                    nodes.append(node)
                    sizes.append((len(found), first))
                if nodes:
                    size, first = np.array(sizes, np.int32).T
                    place = np.arange(first.sum()) - np.repeat(np.cumsum(first) - first, first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(shingles)), pa.array(np.repeat(np.array(nodes, np.int64), first)),
                         pa.array(np.repeat(size, first)), pa.array(place.astype(np.int32))], names)

    return docs.select(text).mapInArrow(run, "shingle long, node long, size int, place int")


def one_list_each(postings: DataFrame) -> DataFrame:
    """The index without lists that hold the same nodes as another.

    A passage that some texts share gives such a list for each of its shingles. The first in the order of
    shingles stays, where the positions of all its nodes are lowest and tell most about what can follow.
    """
    lists = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.sum("place").alias("places"))
    first = lists.groupBy("n", "members").agg(F.min(F.struct("places", "shingle"))["shingle"].alias("shingle"))
    return saved(postings.join(first, "shingle", "left_semi"), "index")


def _sets(docs: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """The shingle sets of the given nodes, once each, with the upper 48 bits of every shingle.

    A bit table of fixed size tells the tasks which sets are asked for; the
    few that it lets through for nothing are dropped by the joins that follow.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counts += np.bincount(_slot(mix(batch.column(0).to_numpy().astype(np.uint64))), minlength=COUNTERS)
        yield from _slices(counts, ["slice", "counts"])

    wanted = _merged(nodes.select("node").mapInArrow(marks, "slice int, counts binary")) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for words in words_of(batch.column(0)):
                rows = []
                for found in shingle_sets(words, SHINGLE_WORDS):
                    node = _node(found)
                    if node and node not in done and wanted[_slot(mix(np.array([node], np.uint64)))[0]]:
                        done.add(node)
                        rows.append((node, found.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                        ["node", "shingles"])

    return docs.select(text).mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _linked(pairs: DataFrame, docs: DataFrame, text: str, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact intersection."""
    sets = _sets(docs, text, pairs.select(F.explode(F.array("a", "b")).alias("node")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                both = np.zeros(((len(left.as_buffer()) + len(right.as_buffer())) // 6, 8), np.uint8)
                both[:, 2:] = np.frombuffer(left.as_py() + right.as_py(), np.uint8).reshape(-1, 6)
                both = np.sort(both.view(np.uint64).ravel())
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   threshold: int = THRESHOLD_PCT) -> DataFrame:
    """One row per document: its number of distinct shingles and its component.

    Documents link when ``100 * shared >= threshold * union`` of their distinct
    5-word shingles, ASCII capitals counting as small; a text with fewer words
    has its whole word sequence as one shingle. ``component_id`` is the
    smallest key reachable by links, the document's own included. Null, empty
    and blank texts have no shingle and link with nothing. Rows with a null key
    keep their place and take no part in the choice of the smallest key; other
    columns are not read.
    """
    spark = docs.sparkSession
    members = saved(shingle_nodes(docs, key, text), "members")
    counts = _frequencies(docs, text)
    index = _postings(docs, text, counts, threshold)
    same = Window.partitionBy("shingle")
    index = index.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
    index = one_list_each(saved(index.where("low < high").drop("low", "high").distinct(), "postings"))

    def fits(x: str, y: str) -> Column:
        # Shingles before the shared one differ, so the rest bounds what two sets can share.
        most = F.least(F.col(f"{x}size") - F.col(f"{x}place"), F.col(f"{y}size") - F.col(f"{y}place"))
        return (100 + threshold) * most >= threshold * (F.col(f"{x}size") + F.col(f"{y}size"))

    def link(pairs: DataFrame) -> DataFrame:
        # Every row holds two whole shingle sets.
        with small_batches(spark):
            return saved(_linked(pairs, docs, text, threshold), "links")

    def grouped(groups: DataFrame) -> DataFrame:
        """The index lists that still hold nodes of several components."""
        own = index.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        own = own.withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same)})
        return own.where("low < high").drop("low", "high")

    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    hubs = spark.createDataFrame([], "node long, used boolean")
    for _ in range(HUB_TURNS):
        hub = F.min(F.when(F.col("used").isNull(), F.struct("place", "node", "group", "size"))).over(same)
        near = grouped(groups).join(hubs, "node", "left").withColumn("hub", hub)
        near = near.where((F.col("group") != F.col("hub.group")) & fits("", "hub."))
        pairs = saved(near.groupBy(F.col("node").alias("a")).agg(F.min(F.struct("hub.place", "hub.node"))["node"].alias("b")), "pairs")
        hubs = hubs.unionByName(pairs.select(F.col("b").alias("node"), F.lit(True).alias("used"))).distinct()
        links = links.unionByName(link(pairs))
        groups = components(links)

    step = math.log(100 / threshold)
    left = saved(grouped(groups).withColumn("block", F.floor(F.log("size") / step).cast("int")), "grouped")
    # Sizes up to the threshold apart lie in the same block or in neighbours; the smaller set looks up the larger.
    right = left.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") - 1)))
    pairs = (left.alias("x").join(right.alias("y"), ["shingle", "block"])
             .where((F.col("x.group") != F.col("y.group")) & fits("x.", "y.")
                    & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node")))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    groups = components(links.unionByName(link(saved(pairs, "pairs"))))

    members = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = members.where("size > 0").groupBy("group").agg(F.min(key).alias("component_id"))
    return members.join(smallest, "group", "left").select(
        key, F.col("size").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id"))
