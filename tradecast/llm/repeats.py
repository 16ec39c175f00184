"""Removing passages that occur more than once anywhere in a corpus, byte by byte.

Every stretch of ``length`` bytes is filed under the smallest hash inside it, so
equal stretches meet under the same hash wherever they stand. Neighbouring
stretches with the same hash form a piece. Pieces that occur twice as a whole
are repeats; where different pieces share a hash, their suffixes are sorted by the
first bytes, twice as many in each pass, up to ``length``: suffixes that are still
equal then start with a stretch that repeats. Most text is unique, so hashes are
counted first and only pieces whose hash occurs again are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.tables import saved
from tradecast.llm.words import Words, text_buffers, words_of

LENGTH = 200
_GRAM = 32
BLOCK_BYTES = 2 << 20
"""Pieces are compared in blocks of about this size; pieces with the same hash stay together."""


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    rows = -(-len(values) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _pieces(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first stretch, number of stretches, hash and digest of every piece of a chunk.

    The last array tells which pieces may hold a stretch twice: where a stretch
    starts with the smallest hash and the next one, which leaves that place out,
    has the same smallest hash. Of two equal stretches in one piece, the first
    or one between them always starts so.
    """
    none = (*(np.zeros(0, np.int64),) * 5, np.zeros(0, bool))
    gram = min(_GRAM, length)
    size = len(words.data)
    if size < length:
        return none
    at = np.arange(size - gram + 1)
    hashes = words.span_hashes(at, at + gram)
    least = _smallest(hashes, length - gram + 1)
    text = np.repeat(np.arange(len(words)), np.diff(words.text_bounds))
    first = np.flatnonzero(text[: len(least)] == text[length - 1 :])
    if not len(first):
        return none
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(first) > 1) | (least[first[1:]] != least[first[:-1]]) | (text[first[1:]] != text[first[:-1]])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(first)))
    start = first[begin]
    digest = words.span_hashes(start, start + count + length - 1)
    again = np.append(~new[1:], False) & (hashes[first] == least[first])
    return (text[start], start - words.text_bounds[text[start]], count, least[start].view(np.int64),
            digest.view(np.int64), np.logical_or.reduceat(again, begin))


def _classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that occur more than once, and a number per key, the same for equal ones."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=-1) != 0
    number = np.cumsum(new)
    shared = ~(new & np.append(new[1:], True))
    return order[shared], number[shared]


def open_prefixes(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its ``length``-byte stretches stand anywhere else in the pieces."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    room = np.repeat(ends, sizes) - np.arange(len(data))
    width = min(length, 7)
    keys = np.zeros(len(data), np.int64)
    for k in range(width):
        keys[: len(data) - k] += data[k:].astype(np.int64) << (8 * k)
    at = np.flatnonzero(room >= width)
    while True:
        own, number = _classes(keys[at])
        at = at[own]
        rank = np.zeros(len(data), np.int64)
        rank[at] = number
        if width == length:
            break
        # A longer string that repeats starts with one that repeats and ends with one, so all others are left out.
        step = min(width, length - width)
        at = np.sort(at[room[at] >= width + step])
        at = at[rank[at + step] > 0]
        keys[at] = rank[at] * (len(data) + 1) + rank[at + step]
        width += step
    return [rank[e - n : e - length + 1] > 0 for e, n in zip(ends, sizes, strict=True)]


def _shared_stretches(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``digest`` and the repeated stretches (first, number) of every piece that has some."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        for (anchor, digest, _), open_ in zip(rows, open_prefixes([r[2] for r in rows], length), strict=True):
            edge = np.flatnonzero(np.diff(np.concatenate(([0], open_.view(np.int8), [0]))))
            out += [(anchor, digest, int(a), int(b - a)) for a, b in zip(edge[::2], edge[1::2], strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "skip", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield compare(rows)

    pieces = pieces.select("anchor", "digest", "data").repartition("anchor").sortWithinPartitions("anchor")
    return pieces.mapInArrow(run, "anchor long, digest long, skip long, count long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: what is left of its UTF-8 bytes, and how much went.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same or another document. ``n_spans`` counts the
    maximal removed runs. A null text counts as empty. Equal rows are each
    other's copies; other columns are not read.
    """
    own = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("mark")).alias("doc"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), lower=False):
                number, *rest = _pieces(words, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(number + words.first)), *map(pa.array, rest)],
                    ["doc", "start", "count", "anchor", "digest", "again"])

    doc_type = own.schema["doc"].dataType.simpleString()
    pieces = own.mapInArrow(cut, f"doc {doc_type}, start long, count long, anchor long, digest long, again boolean")
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    anchors = saved(anchors.where((F.col("n") > 1) | F.col("again")).select("anchor"), "anchors")
    pieces = saved(pieces.join(anchors, "anchor", "left_semi"), "pieces")
    kinds = pieces.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "count")).alias("one"), F.max("again").alias("again"))
    kinds = saved(kinds, "kinds")
    # A piece of its own kind is compared as well if its smallest hash stands in it again: it may repeat within itself.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("again"))
    mixed = mixed.where((F.col("kinds") > 1) | F.col("again")).select("anchor")
    wanted = kinds.join(mixed, "anchor").select("anchor", "digest", "one.*")
    # A piece that already occurs twice still shows the others what they share with it; equal rows repeat it, rightly.
    wanted = own.join(wanted, "doc").withColumn(
        "data", F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("count") + length - 1).cast("int")))
    shared = saved(_shared_stretches(wanted, length), "shared")
    inner = pieces.join(shared.withColumnRenamed("count", "some"), ["anchor", "digest"]).select(
        "doc", (F.col("start") + F.col("skip")).alias("start"), F.col("some").alias("count"))
    whole = pieces.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("doc", "start", "count")
    runs = inner.unionByName(whole).distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    runs = saved(runs, "runs")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            out = []
            for i, runs in enumerate(batch.column(2).to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                steps = np.zeros(len(own) + 1, np.int64)
                for r in runs or ():
                    steps[r["start"]] += 1
                    steps[r["start"] + r["count"] + length - 1] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                left = own[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(own), int(gone.sum()), spans, left, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    out = own.join(runs, "doc", "left").select("doc", "text", "runs").mapInArrow(
        strip, f"doc {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return out.select(F.col("doc.key").alias(key), *out.columns[1:])
