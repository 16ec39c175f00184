"""Toxic spans and document scores from a linear-chain conditional random field.

Words and their prefixes that labelled toxic documents use far more often than
clean ones label the words of the training documents. A chain of two states
(toxic or not) over the words of a sentence learns from them; its
forward-backward marginals say how likely each word is toxic in its context.
A document's score follows from the sum of its marginals, and the offending
spans are the runs of words above one half.

With two states, the forward and the backward messages are one number each, the
log odds of the toxic state, and all sentences of a chunk advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.words import Words, words_of

MAX_DOCUMENTS_PER_LABEL = 2000
"""The model is fitted on at most this many labelled documents of each kind, chosen by a hash of their key."""
PREFIXES = (3, 4, 5, 6)
SLOTS = 1 << 20
CHAIN_WORDS = 64
"""A chain ends with a sentence or line, or after this many words."""
MIN_TOXIC_DOCUMENTS = 4
MIN_LOG_RATIO = 2.5
ROUNDS = 30
FIRST = -3.0
"""Log odds that a chain begins in the toxic state, before its first word is seen."""
_FLOOR = 1e-6
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


@dataclass
class Model:
    """Weights by feature slot, the change between states (from, to), and the document score's two numbers."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    change: np.ndarray = field(default_factory=lambda: np.array([[0.0, -3.0], [-1.0, 0.0]]))
    score: tuple[float, float] = (0.0, 1.0)


def _features(words: Words) -> np.ndarray:
    """A row of feature slots for each word: the word itself and its first bytes."""
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    spans = [words.hashes]
    for k, n in enumerate(PREFIXES, 1):
        spans.append(words.span_hashes(words.start, np.minimum(words.start + n, words.end)) * np.uint64(2 * k + 1))
    return np.stack([(s >> shift).astype(np.int32) for s in spans], 1)


def _chains(words: Words) -> np.ndarray:
    """The first word of every chain, and the number of words at the end."""
    n = len(words.hashes)
    if not n:
        return np.zeros(1, np.int64)
    first = np.zeros(n + 1, bool)
    first[words.bounds] = True
    first[1:] |= _ENDS[words.data[words.end - 1]]
    breaks = np.concatenate(([0], np.cumsum(words.data == 10)))
    first[1:n] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    starts = np.flatnonzero(first)
    place = np.arange(n) - starts[np.searchsorted(starts, np.arange(n), "right") - 1]
    first[:n] |= place % CHAIN_WORDS == 0
    return np.flatnonzero(first)


def _message(x: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log odds of the next state from the log odds ``x`` of this one."""
    return np.logaddexp(change[0, 1], x + change[1, 1]) - np.logaddexp(change[0, 0], x + change[1, 0])


def _marginals(odds: np.ndarray, chains: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's forward odds, backward odds and chance of being toxic."""
    forward, backward = odds.astype(float), np.zeros(len(odds))
    forward[chains[:-1]] += FIRST
    sizes = np.diff(chains)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = chains[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    left = [int(np.searchsorted(-sizes, -t, "left")) for t in range(longest + 1)]
    for t in range(1, longest):
        at = start[: left[t]] + t
        forward[at] += _message(forward[at - 1], change)
    for t in range(longest - 2, -1, -1):
        at = start[: left[t + 1]] + t
        backward[at] = _message(odds[at + 1] + backward[at + 1], change.T)
    return forward, backward, 1 / (1 + np.exp(-np.clip(forward + backward, -40, 40)))


def _word_labels(features: list[np.ndarray], bounds: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Marks the words of toxic documents that have a feature typical of such documents."""
    seen = {kind: np.zeros(SLOTS) for kind in (False, True)}
    at = 0
    for rows, edges in zip(features, bounds, strict=True):
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            seen[bool(toxic[at])][np.unique(rows[low:high])] += 1
            at += 1
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    ratio = np.log((seen[True] + 0.5) / n_toxic) - np.log((seen[False] + 0.5) / n_clean)
    typical = (seen[True] >= MIN_TOXIC_DOCUMENTS) & (ratio >= MIN_LOG_RATIO)
    labels, at = [], 0
    for rows, edges in zip(features, bounds, strict=True):
        own = np.repeat(toxic[at : at + len(edges) - 1], np.diff(edges))
        labels.append(typical[rows].any(1) & own)
        at += len(edges) - 1
    return labels


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """A model from labelled texts; without toxic or without clean ones, every score is the toxic share."""
    toxic = np.asarray(toxic, bool)
    model, chunks = Model(), list(words_of(texts))
    if toxic.all() or not toxic.any():
        share = toxic.mean() if len(toxic) else 0.0
        return Model(score=(float(np.log((share + _FLOOR) / (1 - share + _FLOOR))), 0.0))
    features, bounds = [_features(w) for w in chunks], [w.bounds for w in chunks]
    chains = [_chains(w) for w in chunks]
    labels = _word_labels(features, bounds, toxic)
    speed, speed_change = np.full(SLOTS, 1e-3), np.full((2, 2), 1e-3)
    for _ in range(ROUNDS):
        slope, slope_change = np.zeros(SLOTS), np.zeros((2, 2))
        for rows, ends, label in zip(features, chains, labels, strict=True):
            odds = model.weights[rows].sum(1)
            forward, backward, chance = _marginals(odds, ends, model.change)
            miss = label - chance
            hit = np.abs(miss) > 1e-4
            slope += np.bincount(rows[hit].ravel(), np.repeat(miss[hit], rows.shape[1]), SLOTS)
            inner = np.ones(len(odds), bool)
            inner[ends[:-1]] = False
            now = np.flatnonzero(inner)
            after = odds[now] + backward[now]
            joint = np.stack([model.change[i, j] + i * forward[now - 1] + j * after for i in (0, 1) for j in (0, 1)])
            joint = np.exp(joint - joint.max(0))
            joint /= joint.sum(0)
            pair = 2 * label[now - 1] + label[now]
            slope_change += (np.bincount(pair, minlength=4) - joint.sum(1)).reshape(2, 2)
        speed += slope**2
        speed_change += slope_change**2
        model.weights += (0.7 * slope / np.sqrt(speed)).astype(np.float32)
        model.change += 0.3 * slope_change / np.sqrt(speed_change)
    model.score = _calibrated(np.concatenate([_evidence(model, w)[0] for w in chunks]), toxic)
    return model


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on a document's evidence, by Newton steps with a small ridge."""
    x = np.stack((np.ones(len(evidence)), evidence), 1)
    b = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * b)
    return float(b[0]), float(b[1])


def _evidence(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Log of the expected number of toxic words of each document, and every word's chance."""
    odds = model.weights[_features(words)].sum(1)
    chance = _marginals(odds, _chains(words), model.change)[2]
    total = np.concatenate(([0.0], np.cumsum(np.where(chance > 0.01, chance, 0.0))))
    return np.log(np.maximum(total[words.bounds[1:]] - total[words.bounds[:-1]], 0) + 0.01), chance


def _spans(words: Words, chance: np.ndarray) -> pa.Array:
    """Runs of toxic words of each document, in code points."""
    text = words.text_of_word()
    bad = np.concatenate(([False], chance >= 0.5, [False]))
    same = np.concatenate(([False], text[1:] == text[:-1], [False]))[: len(text) + 1]
    first = np.flatnonzero(bad[1:-1] & ~(bad[:-2] & same[:-1]))
    last = np.flatnonzero(bad[1:-1] & ~(bad[2:] & same[1:]))
    seen = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    before = seen[words.text_bounds[text[first]]]
    pairs = pa.StructArray.from_arrays(
        [pa.array(seen[words.start[first]] - before), pa.array(seen[words.end[last]] - before)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(words) + 1)).astype(np.int32)), pairs)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most: int = MAX_DOCUMENTS_PER_LABEL) -> Model:
    """A model from at most ``most`` documents labelled 1 and as many labelled 0; null labels are left out."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    chosen = [marks.where(F.col("label") == kind).orderBy(F.xxhash64("key"), "key").limit(most) for kind in (0, 1)]
    sample = rows.join(chosen[0].unionByName(chosen[1]), "key").toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``score`` from 0 to 1 and its toxic ``spans`` (code points, end exclusive).

    A null or empty text has no span and the score of a text without toxic
    words. Repeated rows each get their own result; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                evidence, chance = _evidence(model, words)
                score = 1 / (1 + np.exp(-np.clip(model.score[0] + model.score[1] * evidence, -700, 700)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words)), pa.array(score), _spans(words, chance)],
                    [key, "score", "spans"])

    id_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {id_type}, score double, spans array<struct<start:long,end:long>>")
