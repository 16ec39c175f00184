"""Secret scans that look inside encoded text.

Each text is the first layer of a worklist. Every layer is searched for
secrets, then unwrapped: URL escapes, Unicode escapes, base64 runs and
compressed data each give further layers, until no new layer appears. Base64
lines that follow each other are read as one run and also line by line, so a
secret cut by a line end may be listed in full and in part. A layer
seen before at the same place is skipped, so data that unpacks to itself ends,
and copies at other places are scanned like the first. Each character of
a layer remembers which part of the original text it came from, so a secret
found five layers deep still has a span in the text.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
CODE = re.compile(r"[A-Za-z0-9+/_-]+")
CODE_LINES = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t>]*+[A-Za-z0-9+/_-]++)++")
MIN_LINE = 16
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY|\xfd7zXZ\x00")
TWO_BYTE_TEXT = re.compile(r"(?:[\x01-\x7f]\0){8}|(?:\0[\x01-\x7f]){8}")

MAX_UNPACKED = 64 << 20
"""Compressed data that unpacks to more bytes is left closed and counted in ``n_closed``."""


class Layer(NamedTuple):
    """A decoded text; character ``i`` came from ``start[i]`` to ``end[i]`` of the original.

    ``place`` is the part of the original that the whole layer was decoded from.
    """

    text: str
    start: np.ndarray | None
    end: np.ndarray | None
    depth: int
    place: tuple[int, int]

    def span(self, low: int, high: int) -> tuple[int, int]:
        if self.start is None:
            return low, high
        return int(self.start[low:high].min()), int(self.end[low:high].max())


def secrets_in(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind number, start and end of the secrets that stand in plain text."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= MIN_VALUE:
            yield 0, m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield 1, m.start(), m.end()
    for m in HEX.finditer(text):
        yield 2, m.start(), m.end()


def _unescaped(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every run that ``pattern`` finds replaced by what it stands for."""
    parts, starts, ends, at = [], [], [], 0
    low = np.arange(len(layer.text)) if layer.start is None else layer.start
    high = low + 1 if layer.end is None else layer.end
    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        if new is None:
            continue
        parts += [layer.text[at : m.start()], new]
        first, last = layer.span(m.start(), m.end())
        starts += [low[at : m.start()], np.full(len(new), first)]
        ends += [high[at : m.start()], np.full(len(new), last)]
        at = m.end()
    if not parts:
        return None
    parts.append(layer.text[at:])
    return Layer("".join(parts), np.concatenate([*starts, low[at:]]), np.concatenate([*ends, high[at:]]),
                 layer.depth + 1, layer.place)


def _from_url(run: str) -> str | None:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_unicode(run: str) -> str | None:
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    units = b"".join(int(x, 16).to_bytes(2, "little") for x in run.split("\\u")[1:])
    return units.decode("utf-16-le", "replace")


def _unpack(data: bytes) -> tuple[bytes | None, bool]:
    """Decompressed bytes if ``data`` is compressed, and whether it was too large to open."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        start = lambda: zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        start = bz2.BZ2Decompressor
    elif data[:6] == b"\xfd7zXZ\x00":
        start = lzma.LZMADecompressor
    else:
        return None, False
    out = None
    while data:
        opener = start()
        try:
            part = opener.decompress(data, MAX_UNPACKED + 1 - len(out or b""))
        except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
            break  # What follows the last member need not be compressed.
        out = (out or b"") + part
        if len(out) > MAX_UNPACKED:
            return None, True
        data = opener.unused_data
    return out, False


def _wrapped_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of each base64 run that goes over several lines, as start and end.

    Wrapped lines have one width, except the first, which may begin behind other
    text, and a shorter last one. A run is tried from the first two lines and
    from each change of width, so words and headings around it do no harm, and
    each line is in a few runs at most. Lines of hyphens are rulers.
    """
    for m in CODE_LINES.finditer(text):
        lines = [c.span() for c in CODE.finditer(text, m.start(), m.end())]
        widths = [0 if text.count("-", a, b) == b - a else b - a for a, b in lines]
        new = 0
        for i in range(len(lines) - 1):
            if i and not widths[i - 1]:
                new = i
            if not widths[i] or not widths[i + 1] or i > new + 1 and widths[i] == widths[i - 1]:
                continue
            stop = i + 1
            while stop < len(lines) and widths[stop] == widths[i + 1]:
                stop += 1
            if stop < len(lines) and 0 < widths[stop] < widths[i + 1]:
                stop += 1
            if max(widths[i], widths[i + 1]) >= MIN_LINE:
                yield lines[i:stop]


def _from_base64(layer: Layer) -> Iterator[tuple[Layer | None, bool]]:
    """Layers for each base64 run, with compressed data unpacked.

    Text that is joined to a run's front shifts its groups of four, so each run is
    read from its first four characters. Bytes that are not UTF-8 are read as one
    character each: text may stand between them. Text in two-byte characters is also
    read without the zeros.
    """
    opened = set()
    runs = chain(_wrapped_runs(layer.text), ([m.span()] for m in BASE64.finditer(layer.text)))
    for lines in ([(run[0][0] + skip, run[0][1]), *run[1:]] for run in runs for skip in range(min(4, run[0][1] - run[0][0]))):
        if len(lines) == 1 and lines[0][0] in opened:
            continue
        run = "".join(layer.text[a:b] for a, b in lines).replace("-", "+").replace("_", "/")
        run = run[: len(run) - (len(run) % 4 == 1)]
        decoded = binascii.a2b_base64(run + "=" * (-len(run) % 4))
        at = np.concatenate([np.arange(a, b) for a, b in lines])
        # Packed data may also begin behind other bytes.
        inside = PACKED.search(decoded, 1)
        for skipped in (0, inside.start()) if inside else (0,):
            data, packed, depth = decoded[skipped:], False, layer.depth
            while True:
                inner, closed = _unpack(data)
                if closed:
                    yield None, True
                if inner is None or inner == data:
                    break
                data, packed, depth = inner, True, depth + 1
            if packed:
                opened.add(lines[0][0])
            if not data or skipped and not packed:
                continue
            try:
                text, wide = data.decode("utf-8"), True
            except UnicodeDecodeError:
                text, wide = data.decode("latin-1"), False
            first, last = layer.span(at[skipped // 3 * 4], lines[-1][1])
            if packed or layer.start is not None:
                start, end = np.full(len(text), first), np.full(len(text), last)
            else:
                width = np.ones(len(text), np.int64)
                if wide:
                    size = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    width += (size > 0x7F).astype(np.int64) + (size > 0x7FF) + (size > 0xFFFF)
                after = np.cumsum(width)
                start = at[(after - width) // 3 * 4]
                end = at[np.minimum((after - 1) // 3 * 4 + 3, len(at) - 1)] + 1
            yield Layer(text, start, end, depth + 1, (first, last)), False
            if TWO_BYTE_TEXT.search(text):
                own = np.frombuffer(text.encode("utf-32-le"), np.uint32) != 0
                yield Layer(text.replace("\0", ""), start[own], end[own], depth + 1, (first, last)), False


def scan(text: str) -> tuple[list[tuple[int, int, int, int]], int]:
    """Secrets of a text as (start, kind number, end, depth), sorted, and the packed runs left closed.

    Depth 0 is the plain text. A span found in several layers is listed once,
    with its least depth.
    """
    found: dict[tuple[int, int, int], int] = {}
    whole = (0, len(text))
    work, seen, closed = [Layer(text, None, None, 0, whole)], {(text, whole)}, 0
    while work:
        layer = work.pop(0)
        for kind, low, high in secrets_in(layer.text):
            start, end = layer.span(low, high)
            found.setdefault((start, kind, end), layer.depth)
        inner = []
        if "%" in layer.text:
            inner.append(_unescaped(layer, URL_ESCAPES, _from_url))
        if "\\" in layer.text:
            inner.append(_unescaped(layer, UNICODE_ESCAPES, _from_unicode))
        for new, shut in _from_base64(layer):
            closed += shut
            inner.append(new)
        for new in inner:
            if new is not None and (new.text, new.place) not in seen:
                seen.add((new.text, new.place))
                work.append(new)
    return sorted((*span, depth) for span, depth in found.items()), closed


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its secrets: kind, span in code points (end exclusive) and layer depth.

    A null text counts as empty and has none. Repeated rows each get their own
    result; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])
        for batch in batches:
            results = [scan(t or "") for t in batch.column(1).to_pylist()]
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "depth": d} for s, k, e, d in r] for r, _ in results]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(kind)), pa.array([n for _, n in results], pa.int64())],
                [key, "secrets", "n_closed"])

    id_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {id_type}, secrets array<struct<kind:string,start:long,end:long,depth:int>>, n_closed long")


def redact(text: str, mark: str) -> str:
    """The text with every secret, encoded ones included, replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end, _ in scan(text)[0]:
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], mark]
        at = end
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same documents and columns, with secrets in ``text`` replaced by ``mark``; null stays null."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            clean = pa.array([t if t is None else redact(t, mark) for t in column.to_pylist()], column.type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return docs.mapInArrow(run, docs.schema)
