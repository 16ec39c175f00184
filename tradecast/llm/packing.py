"""Packing tokenised documents into training sequences of a fixed length.

Documents are encoded once and their tokens stored. Then every task reads a
long run of stored documents and places them one after the other, by bounded-space
online best fit: a document goes to the open sequence that it fills up most.
The open sequences lie in a bitset keyed by free space, so that one shift and
one lowest-bit step find the place. When too many are open, the fullest closes.
No row moves between machines, and a task keeps only free spaces in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.encoders import TextEncoder
from tradecast.llm.tables import saved

OPEN_SEQUENCES = 2048
TASK_TOKENS = 40_000_000
"""Tokens that one task packs. Each task leaves about one sequence partly filled."""
BATCH_BYTES = 4 << 20

PIECE_COLUMNS = {"piece": "int", "start": "long", "length": "long", "tokens": "binary"}

_encoders: dict[str, TextEncoder] = {}


def _encoder(file: str) -> TextEncoder:
    """One encoder per worker process, with the words it has seen."""
    if file not in _encoders:
        _encoders[file] = TextEncoder(file)
    return _encoders[file]


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``limit`` bytes of text, a longer text alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(batch):
        done = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield batch.slice(low, high - low)
        low = high


def encode_in_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                     text: str = "text") -> DataFrame:
    """The tokens of every document and an end token, cut into pieces of ``capacity`` where they are longer.

    Every row of ``docs`` gives at least one row, with all columns but the
    text, and ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids). A null
    text counts as empty. Columns of these names in ``docs`` are replaced.
    """
    given = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in PIECE_COLUMNS])
    schema = given.drop(text).withColumns({c: F.lit(None).cast(t) for c, t in PIECE_COLUMNS.items()}).schema
    width, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, text):
                row, piece, tokens = [], [], []
                for i, ids in enumerate(coder.encode(part.column(text).to_pylist())):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), width)):
                        row.append(i)
                        piece.append(k)
                        tokens.append(ids[at : at + width])
                out = part.drop_columns([text]).take(pa.array(row, pa.int32()))
                number = np.array(piece, np.int32)
                added = [number, number.astype(np.int64) * capacity, np.array([len(t) // 4 for t in tokens], np.int64)]
                yield pa.RecordBatch.from_arrays([*out.columns, *map(pa.array, added), pa.array(tokens, pa.binary())],
                                                 names=schema.names)

    return given.mapInArrow(encode, schema)


class BestFit:
    """Open sequences by free space: ``space`` has bit ``f`` set while one with ``f`` free tokens is open."""

    def __init__(self, capacity: int, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self.space, self.open, self.count, self.begun = 0, [[] for _ in range(capacity + 1)], 0, 0

    def _take(self, free: int) -> int:
        found = self.open[free].pop()
        if not self.open[free]:
            self.space ^= 1 << free
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of 1 to ``capacity`` tokens, and its place in it."""
        fitting = self.space >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.begun
            self.begun += 1
        left = free - length
        if left:
            if self.count == self.most_open:
                self._take((self.space & -self.space).bit_length() - 1)
            self.open[left].append(sequence)
            self.space |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, capacity: int = 4096, most_open: int = OPEN_SEQUENCES,
         task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Every piece with ``sequence_id`` and ``offset``, its first token's place in that sequence.

    ``pieces`` is a stored table with a ``length`` of 1 to ``capacity`` in
    each row, which is read in the same order whenever a task is repeated.
    Sequence ids are unique, not gapless. Columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BestFit(capacity, most_open)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([own.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                                             names=schema.names)

    return pieces.coalesce(max(1, math.ceil(total / task_tokens))).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   text: str = "text") -> DataFrame:
    """All documents as pieces with their tokens, packed into sequences of at most ``capacity`` tokens.

    Null keys, repeated rows and empty texts are packed like any other row; an
    empty table gives an empty result.
    """
    return pack(saved(encode_in_pieces(docs, tokenizer_file, capacity, end_id, text), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its number of pieces and tokens, and the ``tokens`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["tokens"]))
    return packed.groupBy("sequence_id").agg(F.count("offset").alias("pieces"), F.sum("length").alias("length"),
                                             joined.alias("tokens"))
