"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Rolling hashes of several n-gram lengths mark the repeated stretches of each
text; a text fails when a stretch length covers more of its characters than
that length's limit. All counting is vectorised over chunks of whole texts, so
memory does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradecast.llm.words import Words, mix, ngrams, words_of

MIN_WORDS = 10
MAX_REPEATED_WORDS_PCT = 20
MAX_REPEATED_CHARS_PCT = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
"""By n-gram length, the most characters (percent of those in words) that later repeats may cover."""
MAX_REPEATED_LINES_PCT = 30

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _later(keys: np.ndarray) -> np.ndarray:
    """Marks every key that an earlier position already holds."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = ranked[1:] == ranked[:-1]
    return out


def _covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks the words inside the ``n``-word windows that begin at ``at``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that repeat an earlier line, per text."""
    breaks = np.flatnonzero(words.data == 10)
    begins = np.concatenate((words.text_bounds[:-1], breaks + 1))
    ends = np.concatenate((breaks, words.text_bounds[1:]))
    begins, ends = np.sort(begins), np.sort(ends)
    text = np.searchsorted(words.text_bounds, begins, "right") - 1
    text = np.minimum(text, len(words) - 1)
    full = np.searchsorted(words.start, begins) < np.searchsorted(words.start, ends)
    begins, ends, text = begins[full], ends[full], text[full]
    later = _later(words.span_hashes(begins, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    return np.bincount(text, minlength=len(words)), np.bincount(text[later], minlength=len(words))


def measure(words: Words) -> dict[str, np.ndarray]:
    """All measures and the verdict of each text in a chunk; ``words`` must be hashed with case kept."""
    size, text = len(words.hashes), words.text_of_word()
    seen = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    chars = seen[words.end] - seen[words.start]
    word_chars = _per_text(chars, words.bounds)
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[words.data])))
    lines, repeated_lines = _line_counts(words)
    n_words = np.diff(words.bounds)
    own = mix(text.astype(np.uint64) + np.uint64(1))

    repeat_words = np.zeros(len(words), np.int64)
    failed = 100 * repeated_lines > MAX_REPEATED_LINES_PCT * lines
    at = None
    for n, most in MAX_REPEATED_CHARS_PCT.items():
        keys = ngrams(words.hashes, n)
        if at is None:
            at = np.flatnonzero(text[: len(keys)] == text[n - 1 :])
        else:
            at = at[at < len(keys)]
            at = at[text[at] == text[at + n - 1]]
        keys = keys[at] ^ own[at]
        ranked = np.sort(keys)
        twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if not len(twice):
            break
        # A repeated window begins with a shorter repeated window: the next length looks only at these.
        near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        both = twice[near] == keys
        at, keys = at[both], keys[both]
        if n == min(MAX_REPEATED_CHARS_PCT):
            repeat_words = _per_text(_covered(at, n, size), words.bounds)
        covered = _covered(at[_later(keys)], n, size)
        failed |= 100 * _per_text(chars * covered, words.bounds) > most * word_chars
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_WORDS_PCT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": symbols[words.text_bounds[1:]] - symbols[words.text_bounds[:-1]],
        "n_dup_lines": repeated_lines, "n_repeat_words": repeat_words,
        "base_failed": base_failed, "kept": ~(base_failed | failed),
    }


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(w) for w in words_of(texts, lower=False)]
    names = (*MEASURES, "base_failed", "kept")
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, bool if k in names[5:] else int)
            for k in names}


def quality_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, five counts, and whether it is kept.

    ``n_repeat_words`` counts the words inside 5-word windows that a text holds
    twice or more. ``base_failed`` marks texts under ten words or with over a
    fifth of such words; ``kept`` also asks that no n-gram length from 5 to 10
    and no repeated lines exceed their limits. A null or blank text has only
    zeros and fails. Repeated rows each get their own result; other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measured(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v) for v in found.values())], [key, *found])

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in MEASURES)
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {counts}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_measured(batch.column(at))["kept"], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
