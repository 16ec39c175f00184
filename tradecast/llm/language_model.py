"""Text scores from a Katz backoff model over word pairs.

Training counts words and word pairs. Good-Turing estimates take some
probability from seen events; a context's share goes to the words that never
followed it, in proportion to their own probability, with a weight that makes
the probabilities of every context sum to one.

Nearly every word pair of a corpus is rare, so a row for each would take several
times the texts' own space in every shuffle. Texts are therefore held in parts of
about ``PART_TOKENS`` tokens. A part asks once for each of its distinct words and
pairs, as packed arrays of hashes dealt out by hash, and gets their numbers back
the same way. The groups that answer have a bounded size however large the corpus
is, and nothing passes the driver but totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecast.llm.tables import saved, small_batches, temporary
from tradecast.llm.words import Words, mix, words_of

TRUSTED = 5
"""Counts above this are only lowered by a constant; smaller ones get the Good-Turing discount."""
CONSTANT = 0.5
END, START = 1, 2
"""Stand-ins for the end of a text, which is a token, and for the context of its first word."""
PART_TOKENS = 1 << 19
GROUP_TOKENS = 1 << 20
"""Words and pairs are dealt into one group for about this many tokens."""
TURNS = 4
"""A quarter of the parts at a time gets its answers, so that their files never lie on disk together."""
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_TABLE = "group int, keys binary, numbers binary"
_TABLE_NAMES, _TABLE_KINDS = ["group", "keys", "numbers"], [pa.int32(), pa.binary(), pa.binary()]


class Model(NamedTuple):
    """Word table (word, c, p), pair table (context, word, p), context table (context, weight), and three totals.

    ``pairs`` is derived from the texts whenever it is read. Scores come from ``table``, which holds the
    counts of words and pairs and the weights of contexts as packed groups.
    """

    words: DataFrame
    pairs: DataFrame
    contexts: DataFrame
    tokens: int
    distinct: int
    unknown: float
    table: DataFrame
    groups: int
    word_discounts: list[float]
    pair_discounts: list[float]


def discounts(spectrum: dict[int, int]) -> list[float]:
    """What share of its count an event seen 1, 2, ... ``TRUSTED`` times keeps.

    ``spectrum`` says how many events were seen how often. Where the
    Good-Turing estimate is not between 0 and 1, as in small corpora, each
    count loses the same constant as the larger ones.
    """
    n = [spectrum.get(r, 0) for r in range(TRUSTED + 2)]
    plain = [(r - CONSTANT) / r for r in range(1, TRUSTED + 1)]
    if not all(n[1:]):
        return plain
    rest = (TRUSTED + 1) * n[TRUSTED + 1] / n[1]
    found = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest < 1 else 0 for r in range(1, TRUSTED + 1)]
    return found if all(0 < d < 1 for d in found) else plain


def _kept(counts: np.ndarray, shares: list[float]) -> np.ndarray:
    """The discounted counts; 0 stays 0."""
    small = np.array([0, *(r * share for r, share in enumerate(shares, 1))])
    return np.where(counts > TRUSTED, counts - CONSTANT, small[np.minimum(counts, TRUSTED).astype(np.int64)])


# ------------------------------------------------------------ packed arrays


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses well where high bytes are alike."""
    return values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending hashes as steps from one to the next."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _dealt(keys: np.ndarray, groups: int) -> Iterator[tuple[int, slice]]:
    """The group numbers of ascending hashes, each with its stretch of them. ``groups`` is a power of two."""
    edges = np.searchsorted(keys, np.arange(1, groups, dtype=np.uint64) * np.uint64((1 << 64) // groups if groups > 1 else 0))
    edges = [0, *edges.tolist(), len(keys)]
    for group, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if high > low:
            yield group, slice(low, high)


def _summed(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of packed rows, ascending, and the sums of their numbers, one line per kind of number."""
    hashes = [_unpack_keys(row["keys"]) for row in rows]
    values = np.concatenate([_unpack(row["numbers"], np.float64).reshape(-1, len(h)) for h, row in zip(hashes, rows, strict=True)], axis=1)
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.add.reduceat(values[:, order], first, axis=1)


# ------------------------------------------------------------ parts


def _tokens(words: Words) -> np.ndarray:
    """The word hashes of consecutive texts with an end after each text."""
    tokens = np.full(len(words.hashes) + len(words), END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[words.bounds[1:] + np.arange(len(words))] = False
    tokens[inner] = words.hashes
    return tokens


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and texts in parts: ``keys``, token counts, distinct words, and for each token the place of its word there."""

    def part() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate([*tokens, np.array([END, START], np.uint64)]), return_inverse=True)
        own = pa.concat_arrays(keys)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([_pack(np.concatenate(sizes))]),
             pa.array([_pack_keys(words)]), pa.array([_pack(places[:-2].astype(np.uint32))])], ["keys", "sizes", "words", "tokens"])

    keys, sizes, tokens = [], [], []
    for batch in batches:
        for words in words_of(batch.column(1)):
            keys.append(batch.column(0).slice(words.first, len(words)))
            sizes.append(np.diff(words.bounds) + 1)
            tokens.append(_tokens(words))
            if sum(map(len, tokens)) >= PART_TOKENS:
                yield part()
                keys, sizes, tokens = [], [], []
    if keys:
        yield part()


def _parts(docs: DataFrame, key: str, text: str) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(_cut, f"keys array<{kind}>, sizes binary, words binary, tokens binary")
            .withColumn("part", F.monotonically_increasing_id()))


class Part:
    """The distinct words and pairs of a part of the texts.

    ``pair`` is each token's pair; pair ``i`` is the word ``word[i]`` after ``context[i]``, both places in ``words``.
    """

    def __init__(self, row: dict) -> None:
        self.sizes = _unpack(row["sizes"], np.int64)
        self.words = _unpack_keys(row["words"])
        self.tokens = _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.end, self.start = np.searchsorted(self.words, np.array([END, START], np.uint64)).tolist()
        self.begins = np.cumsum(self.sizes) - self.sizes
        before = np.concatenate(([self.start], self.tokens[:-1]))
        before[self.begins] = self.start
        self.codes = before * len(self.words) + self.tokens
        found = np.sort(self.codes)
        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        self.n = np.diff(np.append(first, len(found)))
        self.context, self.word = np.divmod(found[first], len(self.words))

    @cached_property
    def pair(self) -> np.ndarray:
        return np.unique(self.codes, return_inverse=True)[1]

    @cached_property
    def hashes(self) -> np.ndarray:
        return mix(self.words[self.context] * _FACTOR + self.words[self.word])

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.hashes)

    def asked(self, groups: int) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Groups with the hashes asked there: pairs in groups from 0 on, words in those from -1 down."""
        pairs = np.sort(self.hashes)
        yield from ((group, pairs[own], own) for group, own in _dealt(pairs, groups))
        yield from ((~group, self.words[own], own) for group, own in _dealt(self.words, groups))

    def take(self, answers: list[dict], groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of the pairs, and the counts and weights of the words."""
        found = {a["group"]: a["numbers"] for a in answers}
        pairs, words = np.zeros(len(self.hashes)), np.zeros((2, len(self.words)))
        for group, keys, own in self.asked(groups):
            numbers = _unpack(found[group], np.float64).reshape(-1, len(keys))
            if group >= 0:
                pairs[self.order[own]] = numbers[0]
            else:
                words[:, own] = numbers
        # A text's start is a context as often as there are ends.
        words[0, self.start] = words[0, self.end]
        return pairs, *words


def _groups_for(parts: DataFrame) -> int:
    """A power of two, so that each group gets a bounded share of the tokens."""
    tokens = parts.agg(F.sum(F.length("tokens"))).first()[0] or 0
    return 1 << max(0, math.ceil(math.log2(max(tokens / 4 / GROUP_TOKENS, 1))))


def _each_part(parts: DataFrame, use: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from use({name: batch.column(name)[i] if name == "keys" else batch.column(name)[i].as_py()
                                for name in batch.schema.names})

    return parts.mapInArrow(run, schema)


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def _totals(rows: DataFrame, finish: Callable[[np.ndarray], np.ndarray] = lambda numbers: numbers) -> DataFrame:
    """Packed groups with each hash once and what ``finish`` makes of its summed numbers."""

    def add(row: dict) -> Iterator[pa.RecordBatch]:
        keys, numbers = _summed(row["rows"])
        yield _rows([(row["group"], _pack_keys(keys), _pack(finish(numbers)))], _TABLE_NAMES, _TABLE_KINDS)

    return _each_part(rows.groupBy("group").agg(F.collect_list(F.struct("keys", "numbers")).alias("rows")), add, _TABLE)


def _counted(parts: DataFrame, groups: int) -> DataFrame:
    """How often each word and pair occurs in all parts, as packed groups."""

    def count(row: dict) -> Iterator[pa.RecordBatch]:
        part = Part(row)
        words = np.stack((np.bincount(part.tokens, minlength=len(part.words)), np.zeros(len(part.words)))).astype(np.float64)
        pairs = part.n[part.order].astype(np.float64)
        yield _rows([(group, _pack_keys(keys), _pack(pairs[own] if group >= 0 else words[:, own].copy()))
                     for group, keys, own in part.asked(groups)], _TABLE_NAMES, _TABLE_KINDS)

    return _totals(_each_part(parts, count, _TABLE))


def _answered(parts: DataFrame, table: DataFrame, groups: int, use: Callable[[dict], Iterator[pa.RecordBatch]],
              schema: str) -> Iterator[DataFrame]:
    """What ``use`` makes of the parts and their ``answers``: for each group they ask, the numbers of the hashes asked there.

    The parts take turns. Each result must be stored before the next one is asked for, which frees what it was made from.
    """
    names, kinds = ["part", "group", "numbers"], [pa.int64(), pa.int32(), pa.binary()]

    def ask(row: dict) -> Iterator[pa.RecordBatch]:
        yield _rows([(row["part"], group, _pack_keys(keys)) for group, keys, _ in Part(row).asked(groups)],
                    ["part", "group", "keys"], kinds)

    def look_up(row: dict) -> Iterator[pa.RecordBatch]:
        keys, numbers = np.zeros(0, np.uint64), np.zeros((2 if row["group"] < 0 else 1, 0))
        if row["known"]:
            keys, numbers = _summed(row["known"])
        # One more place, which has zeros, stands for all unknown hashes.
        numbers = np.concatenate((numbers, np.zeros((len(numbers), 1))), axis=1)
        for asked in row["asked"]:
            wanted = _unpack_keys(asked["keys"])
            at = np.searchsorted(keys, wanted)
            if len(keys):
                at[keys[np.minimum(at, len(keys) - 1)] != wanted] = len(keys)
            yield _rows([(asked["part"], row["group"], _pack(numbers[:, at]))], names, kinds)

    # Where far more is asked than was counted, a group answers in several copies.
    copies = max(1, _groups_for(parts) // groups)
    known = (table.groupBy("group").agg(F.collect_list(F.struct("keys", "numbers")).alias("known"))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    for turn in range(TURNS):
        own = parts.where(F.pmod(F.hash("part"), F.lit(TURNS)) == turn)
        asked = _each_part(own, ask, "part long, group int, keys binary").withColumn("copy", F.pmod(F.xxhash64("part"), F.lit(copies)).cast("int"))
        asked = asked.groupBy("group", "copy").agg(F.collect_list(F.struct("part", "keys")).alias("asked"))
        found = _each_part(asked.join(known, ["group", "copy"], "left"), look_up, "part long, group int, numbers binary")
        with temporary(parts.sparkSession) as keep, small_batches(parts.sparkSession, 1):
            answers = keep(found, "answers").groupBy("part").agg(F.collect_list(F.struct("group", "numbers")).alias("answers"))
            yield _each_part(own.join(answers, "part"), use, schema)


# ------------------------------------------------------------ the model


def _unpacked(table: DataFrame, line: int, schema: str) -> DataFrame:
    """A row for every word of packed groups with its count (line 0) or its weight as a context (line 1), unless that is 0."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(row: dict) -> Iterator[pa.RecordBatch]:
        keys = _unpack_keys(row["keys"])
        numbers = _unpack(row["numbers"], np.float64).reshape(-1, len(keys))[line]
        seen = numbers > 0
        yield pa.RecordBatch.from_arrays([pa.array(keys[seen].view(np.int64)), pa.array(numbers[seen] if line else numbers[seen].astype(np.int64))], names)

    return _each_part(table.where("group < 0"), run, schema)


def _kept_column(count: str, shares: list[float]) -> Column:
    small = F.get(F.array(*[F.lit(float(r * share)) for r, share in enumerate(shares, 1)]), (F.col(count) - 1).cast("int"))
    return F.when(F.col(count) > TRUSTED, F.col(count) - CONSTANT).otherwise(small)


def _spectra(table: DataFrame) -> tuple[dict[int, int], dict[int, int], int, int]:
    """How many words and how many pairs were seen how often, up to ``TRUSTED + 1`` times; all tokens; distinct words."""

    def run(row: dict) -> Iterator[pa.RecordBatch]:
        counts = _unpack(row["numbers"], np.float64)[: len(_unpack_keys(row["keys"]))].astype(np.int64)
        seen = np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)
        yield _rows([(row["group"] < 0, int(counts.sum()), int((counts > 0).sum()), seen.tolist())],
                    ["word", "tokens", "events", "seen"], [pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64())])

    found = _each_part(table, run, "word boolean, tokens long, events long, seen array<long>").groupBy("word").agg(
        F.sum("tokens").alias("tokens"), F.sum("events").alias("events"), *[F.sum(F.get("seen", F.lit(r))).alias(f"n{r}") for r in range(1, TRUSTED + 2)])
    rows = {r["word"]: r for r in found.collect()}
    words, pairs = ({r: rows[kind][f"n{r}"] for r in range(1, TRUSTED + 2)} if kind in rows else {} for kind in (True, False))
    return words, pairs, rows[True]["tokens"] if rows else 0, rows[True]["events"] if rows else 0


def _pair_rows(docs: DataFrame, text: str) -> DataFrame:
    """How often each word follows each context: ``context``, ``word`` and ``c``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches):
            part = Part({c: batch.column(c)[0].as_py() for c in ("sizes", "words", "tokens")})
            words = part.words.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words[part.context]), pa.array(words[part.word]), pa.array(part.n)],
                                             ["context", "word", "n"])

    found = docs.select(F.lit(0).alias("key"), text).mapInArrow(run, "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("c"))


def train(docs: DataFrame, text: str = "text") -> Model:
    """The model of all given texts."""
    spark = docs.sparkSession
    with temporary(spark) as keep:
        with small_batches(spark):
            parts = keep(_parts(docs.select(F.lit(0).alias("key"), text), "key", text), "parts")
        groups = _groups_for(parts)
        with small_batches(spark, 1):
            counts = saved(_counted(parts, groups), "counts")
            seen_words, seen_pairs, tokens, distinct = _spectra(counts)
            of_words, of_pairs = discounts(seen_words), discounts(seen_pairs)
            words = saved(_unpacked(counts, 0, "word long, c long").withColumn("p", _kept_column("c", of_words) / F.lit(max(tokens, 1))), "words")
        unknown = 1 - (words.agg(F.sum("p")).first()[0] or 0.0)

        def share(row: dict) -> Iterator[pa.RecordBatch]:
            part = Part(row)
            pairs, count, _ = part.take(row["answers"], groups)
            # A pair's figures are split among the parts that have it, by its occurrences there.
            own = part.n / pairs
            free = np.bincount(part.context, own * (pairs - _kept(pairs, of_pairs)), len(count))
            taken = np.bincount(part.context, own * (_kept(count, of_words) / max(tokens, 1))[part.word], len(count))
            numbers = np.stack((free / np.maximum(count, 1), taken))
            yield _rows([(~group, _pack_keys(part.words[own]), _pack(numbers[:, own].copy())) for group, own in _dealt(part.words, groups)],
                        _TABLE_NAMES, _TABLE_KINDS)

        def weigh(numbers: np.ndarray) -> np.ndarray:
            free, taken = numbers
            return np.stack((np.zeros(len(free)), free / np.maximum(1 - taken, unknown)))

        shares = [keep(rows, f"shares-{turn}") for turn, rows in enumerate(_answered(parts, counts, groups, share, _TABLE))]
        with small_batches(spark, 1):
            weights = saved(_totals(reduce(DataFrame.unionByName, shares), weigh), "weights")
            contexts = saved(_unpacked(weights, 1, "context long, weight double"), "contexts")

    # A text's start is a context as often as there are ends.
    totals = words.select(F.when(F.col("word") == END, START).otherwise(F.col("word")).alias("context"), F.col("c").alias("total"))
    pairs = _pair_rows(docs, text).join(totals, "context").select(
        "context", "word", (_kept_column("c", of_pairs) / F.col("total")).alias("p"))
    return Model(words, pairs, contexts, tokens, distinct, unknown, counts.unionByName(weights), groups, of_words, of_pairs)


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: tokens, known tokens, and two log10 probabilities of its text.

    Tokens are the words, ASCII capitals counting as small, and one end.
    ``base_score`` adds one half to every word count; ``score`` is the backoff
    model's: the pair if it was seen, else the context's weight times the word
    alone. All unknown words are one event. A null text counts as empty, which
    is the end alone. Repeated rows each get the result; other columns are not
    read.
    """
    _, _, _, tokens, distinct, unknown, table, groups, of_words, of_pairs = model

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        part = Part(row)
        pairs, count, weight = part.take(row["answers"], groups)
        alone = np.where(count > 0, _kept(count, of_words) / max(tokens, 1), unknown)[part.word]
        total, weight = count[part.context], weight[part.context]
        backed_off = np.where(total > 0, weight, 1.0) * alone
        chance = np.log10(np.where(pairs > 0, _kept(pairs, of_pairs) / np.maximum(total, 1), backed_off))
        base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
        yield pa.RecordBatch.from_arrays(
            [row["keys"].values, pa.array(part.sizes), pa.array(np.add.reduceat((count > 0)[part.tokens].astype(np.int64), part.begins)),
             pa.array(np.add.reduceat(base[part.tokens], part.begins)), pa.array(np.add.reduceat(chance[part.pair], part.begins))],
            [key, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double"
    with temporary(docs.sparkSession) as keep:
        with small_batches(docs.sparkSession):
            parts = keep(_parts(docs, key, text), "parts")
        scores = [saved(rows, "scores") for rows in _answered(parts, table, groups, score, schema)]
    return reduce(DataFrame.unionByName, scores).select(
        key, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
