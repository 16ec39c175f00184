"""SentencePiece encoding and decoding: the likeliest split of a text into pieces of a given vocabulary.

The pieces lie in a double-array trie. All piece matches of many text stretches
are found at once by walking the trie from every character in parallel, and a
Viterbi pass picks the split with the highest sum of log scores. Characters
without a piece become their UTF-8 bytes. Spaces are written as a marker
character; decoding restores every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
"""How much worse than the worst piece a character without a piece scores."""
CACHED_STRETCHES = 400_000
_LONG = 256
_OTHER_MARKER = 0x110000
_CODES = _OTHER_MARKER + 1


@dataclass
class Trie:
    """A double-array trie over character codes: child ``c`` of ``s`` is ``base[s] + c`` if ``check`` there is ``s``."""

    codes: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, pieces: dict[str, int]) -> Trie:
        letters = sorted({c for p in pieces for c in p})
        codes = np.zeros(_CODES, np.int32)
        codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        code = {c: i for i, c in enumerate(letters, 1)}
        root: dict = {}
        for text, number in pieces.items():
            node = root
            for c in text:
                node = node.setdefault(code[c], {})
            node[0] = number
        size = 4 * len(pieces) + 4 * len(letters) + 64
        base, check, piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        check[0], free, work = 0, 1, [(0, root)]
        while work:
            state, node = work.pop()
            piece[state] = node.pop(0, -1)
            if not node:
                continue
            children = np.fromiter(node, np.int64)
            low = int(children.min())
            while free < size and check[free] >= 0:
                free += 1
            at = max(free, low)
            while True:
                if at + len(letters) + 1 >= len(check):
                    base, check, piece = (np.concatenate((a, np.full(len(a), v))) for a, v in
                                          ((base, 0), (check, -1), (piece, -1)))
                if check[at] < 0 and (check[children + (at - low)] < 0).all():
                    break
                at += 1
            base[state] = at - low
            check[children + (at - low)] = state
            work += [(at - low + c, child) for c, child in node.items()]
        used = int(np.flatnonzero(check >= 0)[-1]) + len(letters) + 2
        pad = max(0, used - len(check))
        return cls(codes, np.pad(base, (0, pad))[:used], np.pad(check, (0, pad), constant_values=-1)[:used],
                   np.pad(piece, (0, pad), constant_values=-1)[:used])


@dataclass
class Vocabulary:
    """Pieces with log scores; ``byte_ids`` are the 256 pieces that stand for single bytes."""

    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """The pieces of a SentencePiece model file.

        A model made by merging has merge ranks instead of log scores. Rank r
        then counts as a probability in proportion to 1 / (r + 1), as word
        frequencies fall by rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(n)])
        pieces, byte_ids = {}, np.full(256, -1)
        for i in range(n):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[text] = i
        own = np.array(list(pieces.values()))
        if np.exp(scores[own]).sum() > 1.5 and (scores == np.round(scores)).all():
            chances = 1 / (1 - scores[own])
            scores[own] = np.log(chances / chances.sum())
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces")
        return cls(pieces, scores, byte_ids)


class Coder:
    """Encodes and decodes texts; stretches between spaces are split once and remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        self.trie = Trie.build(vocabulary.pieces)
        self.longest = max(map(len, vocabulary.pieces), default=1)
        self.unknown = min((vocabulary.scores[i] for i in vocabulary.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        texts = {i: p.replace(MARKER, " ").encode() for p, i in vocabulary.pieces.items()}
        texts |= {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        sizes = np.zeros(len(self.scores), np.int64)
        sizes[list(texts)] = [len(t) for t in texts.values()]
        self.piece_start = np.concatenate(([0], np.cumsum(sizes)))
        self.piece_bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        # No piece crosses from a letter to a space, or holds a line break: texts can be cut there.
        crossing = any(re.search(f"[^{MARKER}]{MARKER}", p) for p in vocabulary.pieces)
        breaks = any("\n" in p and len(p) > 1 for p in vocabulary.pieces)
        self.stretch = re.compile("(?s:.+)" if crossing or breaks else " *[^ \n]+|\n| +")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and each text's bounds in them."""
        if len(self.known) > CACHED_STRETCHES:
            self._forget()
        known, found, counts = self.known, [], []
        for text in texts:
            parts = self.stretch.findall(" " + text if text else "")
            counts.append(len(parts))
            found += [known.setdefault(p, len(known)) for p in parts]
        new = list(known)[len(self.at) - 1 :] if len(known) >= len(self.at) else []
        if new:
            tokens, sizes = self.split(new)
            self.tokens = np.concatenate((self.tokens, tokens))
            self.at = np.concatenate((self.at, self.at[-1] + np.cumsum(sizes)))
        index = np.array(found, np.int64)
        out, bounds = _gather(self.tokens, self.at[index], self.at[index + 1])
        return out, bounds[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]

    def split(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each stretch in a row, and how many each has."""
        chars = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.int64)
        chars = np.where(chars == ord(MARKER), _OTHER_MARKER, np.where(chars == 32, ord(MARKER), chars))
        sizes = np.array([len(s) for s in stretches])
        first = np.concatenate(([0], np.cumsum(sizes)))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        start, length, piece = self._matches(self.trie.codes[chars], first[owner + 1])
        lone = np.ones(len(chars), bool)
        lone[start[length == 1]] = False
        start = np.concatenate((start, np.flatnonzero(lone)))
        length = np.concatenate((length, np.ones(lone.sum(), np.int64)))
        piece = np.concatenate((piece, np.full(lone.sum(), -1)))
        score = np.where(piece < 0, self.unknown, self.scores[piece])

        # One node before each character and one after each stretch.
        node = start + owner[start]
        best = np.full(len(chars) + len(sizes), -np.inf)
        came, by = np.zeros(len(best), np.int64), np.full(len(best), -1)
        best[first[:-1] + np.arange(len(sizes))] = 0
        place = start - first[owner[start]]
        long = sizes[owner[start]] > _LONG
        order = np.lexsort((length, place))
        short, slow = order[~long[order]], order[long[order]]
        step = place[short] * (self.longest + 1) + length[short]
        edges = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1], [True]))) if len(step) else [0]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            edge = short[low:high]
            to, total = node[edge] + length[edge], best[node[edge]] + score[edge]
            better = total > best[to]
            to, edge = to[better], edge[better]
            best[to], came[to], by[to] = total[better], node[edge], piece[edge]
        if len(slow):
            self._walk(node[slow], node[slow] + length[slow], score[slow], piece[slow], best, came, by)

        # Back from every stretch's end, all stretches at once.
        begin, end = first[:-1] + np.arange(len(sizes)), first[1:] + np.arange(len(sizes))
        on_path = np.zeros(len(best), bool)
        now, goal = end, begin
        while len(now):
            on_path[now] = True
            now = came[now]
            on = now > goal
            now, goal = now[on], goal[on]
        ends = np.flatnonzero(on_path)
        own = np.searchsorted(begin, ends, "right") - 1
        return self._with_bytes(by[ends], own, chars, ends - own - 1, len(sizes))

    def _matches(self, code: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece that stands anywhere, within each stretch."""
        trie, at, state = self.trie, np.arange(len(code)), np.zeros(len(code), np.int64)
        found = []
        for length in range(1, self.longest + 1):
            own = code[at + length - 1]
            after = trie.base[state] + own
            fits = (trie.check[after] == state) & (own > 0)
            at, state = at[fits], after[fits]
            ends = trie.piece[state] >= 0
            found.append((at[ends], np.full(ends.sum(), length), trie.piece[state[ends]]))
            inside = at + length < limit[at]
            at, state = at[inside], state[inside]
            if not len(at):
                break
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3

    @staticmethod
    def _walk(node, to, score, piece, best, came, by) -> None:
        """The same step edge by edge, for stretches so long that few can go together."""
        low = int(node.min())
        total = best[low : int(to.max()) + 1].tolist()
        for a, b, s, p in zip((node - low).tolist(), (to - low).tolist(), score.tolist(), piece.tolist(), strict=True):
            if total[a] + s > total[b]:
                total[b] = total[a] + s
                came[b + low], by[b + low] = a + low, p
        best[low : low + len(total)] = total

    def _with_bytes(self, tokens, own, chars, char_at, n) -> tuple[np.ndarray, np.ndarray]:
        """Replaces every -1 by the byte pieces of its character."""
        width = np.ones(len(tokens), np.int64)
        unknown = np.flatnonzero(tokens < 0)
        char = chars[char_at[unknown]]
        char = np.where(char == _OTHER_MARKER, ord(MARKER), np.where(char == ord(MARKER), 32, char))
        width[unknown] = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
        out = np.repeat(tokens, width)
        if len(unknown):
            data = np.frombuffer(char.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
            out[out < 0] = self.byte_ids[data]
        return out.astype(np.int32), np.bincount(own, width, n).astype(np.int64)

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that ``encode`` turned into these pieces."""
        data, at = _gather(self.piece_bytes, self.piece_start[tokens], self.piece_start[tokens + 1])
        bounds = at[bounds]
        full = bounds[1:] > bounds[:-1]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][full]] = False
        offsets = bounds - np.concatenate(([0], np.cumsum(full)))
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def _gather(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``low`` to ``high`` of ``values`` in a row, and their bounds."""
    bounds = np.concatenate(([0], np.cumsum(high - low)))
    return values[np.arange(bounds[-1]) + np.repeat(low - bounds[:-1], high - low)], bounds


_coders: dict[bytes, Coder] = {}


def _coder(vocabulary: Vocabulary) -> Coder:
    """This process's coder of a vocabulary; it lives on between tasks with what it remembers."""
    mark = vocabulary.scores.tobytes() + "\0".join(vocabulary.pieces).encode()
    if mark not in _coders:
        _coders.clear()
        _coders[mark] = Coder(vocabulary)
    return _coders[mark]


def _runs(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for low in range(0, batch.num_rows, rows):
        yield batch.slice(low, rows)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its piece ids; a null or empty text has none.

    Repeated rows each get their own result; other columns are not read. The
    vocabulary is sent to every task; its size does not depend on the data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in batches:
            for part in _runs(batch):
                tokens, bounds = coder.encode([t or "" for t in part.column(1).to_pylist()])
                pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([part.column(0), pieces], [key, "pieces"])

    id_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {id_type}, pieces array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces") -> DataFrame:
    """The same rows with the column ``decoded``: the text that the piece ids stand for; null or no pieces give ''."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in batches:
            for part in _runs(batch):
                column = part.column(at)
                sizes = np.array([len(x) if x is not None else 0 for x in column.to_pylist()], np.int64) \
                    if column.null_count else np.diff(column.offsets.to_numpy())
                texts = coder.decode(column.flatten().to_numpy(zero_copy_only=False),
                                     np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())],
                                                 [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
