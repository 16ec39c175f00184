"""Aligning the tokens of two tokenizers on the same texts.

Both cut a text's bytes into tokens. Tokens that share bytes are linked; linked
tokens form the smallest groups that stand for the same bytes. To find them, every
token points to the token that reaches farthest right among those it overlaps.
Doubling all pointers at once (pointer jumping) leads each to the last token of its
group after a few steps, which then names the group.

How often two tokens are linked over the corpus tells translations of a token apart
from chance. Every text is encoded once, and its distinct pairs are stored. Runs of
neighbouring documents count their pairs together and later meet the totals of those
pairs only, so no task needs the counts of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.encoders import WordEncoder, byte_letters
from tradecast.llm.packing import slices
from tradecast.llm.tables import saved

CHUNK_BYTES = 6 << 20
_RUN_BYTES = 2 << 20
_RUN_LINKS = 1_000_000
_RUN_TOKENS = 200_000
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_texts(texts: list[str]) -> list[list[str]]:
    """Each text cut at single spaces between words; wider white space stays whole. No token of either kind crosses such a space."""
    parts = [t.split(" ") if t else [] for t in texts]
    # A part that is empty or has white space at an end comes from wider space.
    wide = {p for p in set().union(*parts) if p != p.strip() or not p}
    return [_SINGLE_SPACE.split(t) if wide and not wide.isdisjoint(p) else p for t, p in zip(texts, parts, strict=True)]


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i]``, ``start[i] + 1`` and so on, ``count[i]`` numbers for each ``i``."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


def bounds_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and B token, numbered from 0 by place, from their end positions on the same bytes."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Of two tokens that end together, the one of A is the last.
    last = np.concatenate((np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b)) if n else over_b
    while not np.array_equal(further := last[last], last):
        last = further
    number = np.cumsum(last[:n] == np.arange(n)) - 1
    return number[last[:n]], number[last[n:]]


class Vocabularies:
    """Both tokenizers: A from a byte-level file of ``tokenizers``, B from a SentencePiece model."""

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a = WordEncoder(file_a, spaced=True, plain_specials=True)
        self.b = SentencePieceProcessor(model_file=file_b)
        value = {c: b for b, c in enumerate(byte_letters())}
        names = {number: token for token, number in self.a.whole.get_vocab(with_added_tokens=False).items()}
        texts_a = [bytes(value[c] for c in names.get(i, "")) for i in range(self.a.whole.get_vocab_size())]
        texts_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.tables = [(bounds_of(np.array([len(t) for t in texts])), np.frombuffer(b"".join(texts), np.uint8))
                       for texts in (texts_a, texts_b)]

    def encode(self, parts: list[str]) -> tuple[list[str], tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The parts in some order, and the ids and tokens per part of A and of B."""
        parts, ids_a, bounds = self.a.encode(parts)
        found = self.b.encode(parts, num_threads=1)
        counts = np.array([len(f) for f in found], np.int64)
        ids_b = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
        return parts, (ids_a.astype(np.int64), np.diff(bounds)), (ids_b, counts)


_loaded: dict[tuple[str, str], Vocabularies] = {}


def _vocabularies(*files: str) -> Vocabularies:
    if files not in _loaded:
        _loaded[files] = Vocabularies(*files)
    return _loaded[files]


@dataclass
class Chunk:
    """The distinct stretches of some texts, aligned, and where they stand in the texts."""

    words: np.ndarray
    text_bounds: np.ndarray
    exact: np.ndarray
    ids: tuple[np.ndarray, np.ndarray]
    counts: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]
    n_groups: np.ndarray
    pairs: np.ndarray
    link_pair: np.ndarray
    n_links: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array, vocabularies: Vocabularies) -> Chunk:
        numbers: dict[str, int] = {}
        words, sizes = [np.zeros(0, np.int32)], []
        length = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(length, (length[low - 1] if low else 0) + _RUN_BYTES, "right")))
            run = split_texts(texts.slice(low, high - low).to_pylist())
            new = set().union(*run).difference(numbers)
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new)), strict=True))
            sizes.extend(map(len, run))
            words.append(np.fromiter(map(numbers.__getitem__, chain.from_iterable(run)), np.int32, sum(map(len, run))))
            low = high
        parts, *encoded = vocabularies.encode(list(numbers))
        place = np.zeros(len(parts), np.int32)
        place[[numbers[p] for p in parts]] = np.arange(len(parts))
        return cls._align(place[np.concatenate(words)], bounds_of(np.array(sizes, np.int64)), parts, encoded, vocabularies.tables)

    @classmethod
    def _align(cls, words, text_bounds, parts, encoded, tables) -> Chunk:
        raw = [(" " + p).encode(errors="surrogatepass") for p in parts]
        size = np.array([len(r) for r in raw], np.int64)
        exact = np.ones(len(parts), bool)
        part_of = [np.repeat(np.arange(len(parts)), counts) for _, counts in encoded]
        length = [np.diff(at)[ids] for (ids, _), (at, _) in zip(encoded, tables, strict=True)]
        for part, n in zip(part_of, length, strict=True):
            exact &= np.bincount(part, n, len(parts)).astype(np.int64) == size
        given = np.frombuffer(b"".join(r for r, e in zip(raw, exact, strict=True) if e), np.uint8)
        owner = np.repeat(np.flatnonzero(exact), size[exact])
        for (ids, _), part, (at, data) in zip(encoded, part_of, tables, strict=True):
            own = ids[exact[part]]
            exact[owner[data[ranges(at[own], np.diff(at)[own])] != given]] = False
        # From here on, only parts that both tokenizers give back byte by byte; both cover the same bytes.
        ids, counts, ends = [], [], []
        for (found, n), part, width in zip(encoded, part_of, length, strict=True):
            ids.append(found[exact[part]])
            counts.append(np.where(exact, n, 0))
            ends.append(np.cumsum(width[exact[part]]))
        groups = group_tokens(*ends)
        first = np.searchsorted(ends[1], np.concatenate(([0], ends[0][:-1])), "right")[: len(ids[0])]
        linked = np.searchsorted(ends[1], ends[0]) - first + 1
        codes = np.repeat(ids[0], linked) << 32 | ids[1][ranges(first, linked)]
        pairs, link_pair = np.unique(codes, return_inverse=True)
        owner_a = np.repeat(np.arange(len(parts)), counts[0])
        fresh = np.diff(groups[0], prepend=-1) > 0
        return cls(words, text_bounds, exact, tuple(ids), tuple(counts), groups,
                   np.bincount(owner_a[fresh], minlength=len(parts)), pairs, link_pair,
                   np.bincount(owner_a, linked, len(parts)).astype(np.int64))

    def usable(self) -> np.ndarray:
        """Whether a text has words and both tokenizers keep all its bytes."""
        bad = self.sums(~self.exact)
        return (bad == 0) & (np.diff(self.text_bounds) > 0)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text the sum of a value of its stretches."""
        total = bounds_of(values[self.words].astype(np.int64))
        return total[self.text_bounds[1:]] - total[self.text_bounds[:-1]]

    def pairs_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the distinct pairs of each text begin, the pairs' positions in ``pairs``, and how often the text links them."""
        start, usable = bounds_of(self.n_links), self.usable()
        load = bounds_of(self.sums(self.n_links))
        per_text, pairs, times, low = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while low < len(usable):
            high = max(low + 1, int(np.searchsorted(load, load[low] + _RUN_LINKS, "right")) - 1)
            words = self.words[self.text_bounds[low] : self.text_bounds[high]]
            text = np.repeat(np.arange(high - low), np.diff(self.text_bounds[low : high + 1]))
            words, text = words[usable[low:high][text]], text[usable[low:high][text]]
            linked = self.link_pair[ranges(start[words], self.n_links[words])]
            both, n = np.unique(np.repeat(text, self.n_links[words]) * len(self.pairs) + linked, return_counts=True)
            text, pair = np.divmod(both, max(1, len(self.pairs)))
            per_text.append(np.bincount(text, minlength=high - low))
            pairs.append(pair)
            times.append(n)
            low = high
        return bounds_of(np.concatenate([np.zeros(0, np.int64), *per_text])), np.concatenate(pairs), np.concatenate(times)

    def written(self) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        groups, ids = np.concatenate(self.groups), np.concatenate(self.ids)
        kind = np.repeat([0, 1], [len(i) for i in self.ids])
        order = np.argsort(groups * 2 + kind, kind="stable")
        step = np.diff(groups[order] * 2 + kind[order], append=-1)
        after = np.where(step == 0, ",", np.where((step == 1) & (kind[order] == 0), "|", ";"))
        everything = "".join(
            "".join(chain.from_iterable(zip(map(str, ids[order[i : i + _RUN_TOKENS]].tolist()), after[i : i + _RUN_TOKENS].tolist(),
                                            strict=True))) for i in range(0, len(order), _RUN_TOKENS))
        owner = np.concatenate([np.repeat(np.arange(len(self.exact)), c) for c in self.counts])
        letters = np.searchsorted(10 ** np.arange(1, 12), ids, "right") + 2
        cut = bounds_of(np.bincount(owner, letters, len(self.exact)).astype(np.int64)).tolist()
        own = [everything[a : b - 1] for a, b in zip(cut[:-1], cut[1:], strict=True)]
        for low, high, usable in zip(self.text_bounds[:-1].tolist(), self.text_bounds[1:].tolist(), self.usable(), strict=True):
            yield ";".join(map(own.__getitem__, self.words[low:high].tolist())) if usable else ""


FOUND = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "chunk": "long",
         "pairs": "array<long>", "times": "array<int>"}


def _runs(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.Table]:
    """Rows in runs of about ``limit`` bytes of text."""
    held, size = [], 0
    for part in chain.from_iterable(slices(b, text, limit) for b in batches):
        own = pc.sum(pc.binary_length(part.column(text))).as_py() or 0
        if held and size + own > limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(part)
        size += own
    if held:
        yield pa.Table.from_batches(held)


def align_tokens(docs: DataFrame, file_a: str, file_b: str, key: str = "doc_id", text: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For every document its tokens under A and B, and the groups and links between them.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlapping pairs; ``groups`` lists
    the ids of each group as ``a1,a2|b1;a3|b2``. ``pairs`` are the distinct linked pairs, the A id in the upper 32
    bits, and ``times`` how often each is linked; ``rate_links`` needs both and ``chunk``. A text that is null or
    empty, or that a tokenizer does not give back byte by byte, has zeros and no groups. Repeated rows
    and null keys are documents of their own. Other columns of ``docs`` are left out.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = docs.select("key", *[F.lit(None).cast(t).alias(c) for c, t in FOUND.items()]).schema

    def read(table: pa.Table, number: int) -> pa.Table:
        chunk = Chunk.read(table.column("text").combine_chunks(), _vocabularies(file_a, file_b))
        usable = chunk.usable()
        counts = [np.where(usable, chunk.sums(v), 0) for v in (*chunk.counts, chunk.n_groups, chunk.n_links)]
        bounds, pairs, times = chunk.pairs_by_text()
        edge = pa.array(bounds.astype(np.int32))
        lists = [pa.ListArray.from_arrays(edge, pa.array(v)) for v in (chunk.pairs[pairs], times.astype(np.int32))]
        return pa.Table.from_arrays([table.column("key"), *map(pa.array, counts), pa.array(chunk.written(), pa.string()),
                                     pa.array(np.full(len(table), number)), *lists], names=schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, table in enumerate(_runs(batches, "text", chunk_bytes)):
            # Nothing of a run outlives it, so that a worker holds one at a time.
            yield from read(table, first + k).to_batches(max_chunksize=500)

    return docs.mapInArrow(align, schema).withColumnRenamed("key", key)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Aligned documents with ``n_best`` and ``count_sum``, which say how usual their links are in the corpus.

    A pair's count is the number of documents that link it. ``count_sum`` adds it up over a document's links; ``n_best``
    counts the links that are the most frequent of their A token, ties included. ``chunk``, ``pairs``
    and ``times`` are dropped, all other columns stay.
    """
    stored = saved(aligned, "aligned")
    parts = saved(stored.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair")
                  .agg(F.count("pair").alias("n")), "pair-counts")
    totals = parts.groupBy("pair").agg(F.sum("n").alias("total"))
    # At most one row for each id of A.
    best = F.broadcast(totals.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("total").alias("most")))
    rated = (parts.drop("n").join(totals, "pair").join(best, F.shiftright("pair", 32) == F.col("a"))
             .select("chunk", "pair", "total", (F.col("total") == F.col("most")).alias("best")))
    kept = [c for c in stored.columns if c not in ("chunk", "pairs", "times")]
    schema = stored.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def finish(table: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        lists = [table.column(c).combine_chunks() for c in ("pairs", "times")]
        edge = bounds_of(pc.list_value_length(lists[0]).to_numpy())
        pairs, times = (v.flatten().to_numpy() for v in lists)
        at = np.searchsorted(known.column("pair").to_numpy(), pairs)
        sums = [np.diff(bounds_of(known.column(c).to_numpy()[at] * times)[edge]) for c in ("best", "total")]
        return pa.Table.from_arrays([*[table.column(c) for c in kept], *[pa.array(s.astype(np.int64)) for s in sums]], names=schema.names)

    return stored.groupBy("chunk").cogroup(rated.groupBy("chunk")).applyInArrow(finish, schema)
