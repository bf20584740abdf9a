"""A quality classifier: naive Bayes features under a linear support vector machine.

Texts become indicators of byte n-grams.  Each indicator is scaled by the log ratio of its
smoothed rate in good and in poor texts, which is all that naive Bayes knows; a linear model
with hinge loss, fitted by dual coordinate descent, then weighs the scaled indicators together.
The score is the model's margin on a logistic scale.

The model is fitted on a bounded sample of labelled texts and scores every text of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm import textbytes as T
from lakestar.llm.common import identified

#: Slots that n-grams are hashed to, and the lengths of n-grams in bytes.
SLOTS = 1 << 16
LENGTHS = (1, 2, 3)
#: Maps bytes to classes that carry style rather than topic: letters by case, digits, others as they are.
SHAPE = np.array([ord("A") if chr(b).isupper() and b < 128 else ord("0") if chr(b).isdigit() and b < 128 else b for b in range(256)], np.uint8)


#: Slots before the n-grams: how long a text is, and how often a word follows itself.
_LENGTH, _ECHO, _GRAMS = 0, 48, 64


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the slots of the n-grams it holds, each once, in order; a megabyte or one text at a time."""
    _, offsets = T.buffer_of(texts)
    for first, last in T.pieces(offsets):
        yield from _indicators(texts.slice(first, last - first))


def _indicators(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = T.buffer_of(texts)
    start, end, row = T.word_spans(data, offsets, T.NOT_SPACE)
    word = T.stretch_hash(T.prefix_sums(data), start, end)
    echo = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    share = np.bincount(row[1:], echo, len(texts)) / np.maximum(1, np.bincount(row, minlength=len(texts)))
    shapes, out = SHAPE[data], []
    for a, b, repeated in zip(offsets[:-1], offsets[1:], share):
        shape = shapes[a:b].astype(np.uint32)
        present = np.zeros(SLOTS, bool)
        present[_LENGTH + min(_ECHO - 1, int(3 * np.log2(b - a + 1)))] = True
        present[_ECHO + int(np.ceil(15 * repeated))] = True
        gram = np.zeros(len(shape), np.uint32)
        for n in range(min(max(LENGTHS), len(shape))):
            gram = gram[: len(shape) - n] * np.uint32(0x01000193) + shape[n:] + np.uint32(1)
            if n + 1 in LENGTHS:
                present[_GRAMS + (gram * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(SLOTS - _GRAMS)] = True
        out.append(np.flatnonzero(present))
    return out


class Classifier:
    """A linear model over scaled indicators, each text's brought to length 1."""

    def __init__(self, scale: np.ndarray, weights: np.ndarray, bias: float):
        self.weights, self.squares, self.bias = (weights * scale).astype(np.float32), (scale**2).astype(np.float32), bias
        self.slope, self.offset = 1.0, 0.0

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum()) / max(1e-9, float(self.squares[slots].sum()) ** 0.5) + self.bias

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def calibrate(self, margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> None:
        """Slope and offset of the logistic scale by weighted gradient steps (Newton's method)."""
        x = np.column_stack([margins, np.ones(len(margins))])
        for _ in range(30):
            p = self.scores(margins)
            slope = x.T @ (weight * (p - good)) + 1e-2 * np.array([self.slope - 1, self.offset])
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            self.slope, self.offset = np.array([self.slope, self.offset]) - np.clip(np.linalg.solve(curve, slope), -2, 2)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each slot's smoothed share among good texts to that among poor ones."""
    held = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k] or [np.zeros(0, int)]), minlength=SLOTS) + 1.0 for k in (True, False)]
    return np.log((held[0] / held[0].sum()) / (held[1] / held[1].sum()))


def fit(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, epochs: int = 12, seed: int = 7) -> Classifier:
    """Fit on texts' slots; both classes weigh alike, whatever their numbers.

    One text in five only sets the logistic scale.  Without texts of both kinds there is nothing
    to tell apart, and every text scores the share of good ones (one half without any text).
    """
    if good.all() or not good.any():
        empty = Classifier(np.zeros(SLOTS), np.zeros(SLOTS), 0.0)
        empty.offset = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
        return empty
    learn = np.arange(len(rows)) % 5 != 0
    if len(set(good[learn])) < 2:
        learn[:] = True
    chosen = np.flatnonzero(learn)
    scale = log_count_ratios([rows[i] for i in chosen], good[chosen])
    y = np.where(good, 1.0, -1.0)
    cost = {k: penalty * len(chosen) / (2 * (y[chosen] == k).sum()) for k in (1.0, -1.0)}
    values = {i: scale[rows[i]] / max(1e-9, np.linalg.norm(scale[rows[i]])) for i in chosen}
    w, bias, alpha, rng = np.zeros(SLOTS), 0.0, np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(chosen):
            gradient = y[i] * (values[i] @ w[rows[i]] + bias) - 1
            new = min(max(alpha[i] - gradient / 2.0, 0.0), cost[y[i]])  # squared length: 1 for the text, 1 for the bias
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                bias += (new - alpha[i]) * y[i]
                alpha[i] = new
    model = Classifier(scale, w, bias)
    rest = np.flatnonzero(~learn) if not learn.all() else chosen
    weight = np.where(good[rest], 1 / max(1, good[rest].sum()), 1 / max(1, (~good[rest]).sum())) * len(rest) / 2
    model.calibrate(np.array([model.margin(rows[i]) for i in rest]), good[rest].astype(float), weight)
    return model


def _features(batches):
    for batch in batches:
        rows = pa.array(list(indicators(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.record_batch([batch.column("label"), rows], names=["label", "slots"])


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> Classifier:
    """Fit a classifier on up to ``per_class`` good and as many poor texts.

    ``labels`` has (doc_id, label), 1 for good and 0 for poor.  The sample is drawn by a hash of
    the id, so a rerun learns the same; its bound keeps what reaches the driver small.
    """
    known = labels.filter("doc_id is not null and label in (0, 1)").withColumn("draw", F.xxhash64("doc_id"))
    sample = known.filter("label = 0").orderBy("draw", "doc_id").limit(per_class).unionAll(known.filter("label = 1").orderBy("draw", "doc_id").limit(per_class))
    chosen = sample.select("doc_id", F.col("label").cast("int").alias("label"))
    rows = identified(docs).join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(_features, "label int, slots array<int>").toArrow()
    slots = [np.asarray(r, np.int64) for r in rows.column("slots").to_pylist()]
    order = sorted(range(len(slots)), key=lambda i: (len(slots[i]), slots[i].sum(), slots[i].tobytes()))
    good = rows.column("label").to_numpy() == 1
    return fit([slots[i] for i in order], good[order])


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a higher score means good is likelier.

    A NULL text is scored as an empty one; equal texts get equal scores.
    """

    def run(batches):
        for batch in batches:
            margins = np.array([model.margin(s) for s in indicators(batch.column("text"))])
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(margins), pa.float64())], names=["doc_id", "score"])

    return identified(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
