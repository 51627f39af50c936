"""Quality of texts by support vectors over naive Bayes features.

A text's features are the n-grams that it holds, however often: single words
and pairs, and runs of one to three word shapes. A shape tells a word's case,
its closing signs and whether it repeats the word before, so that junk made of
unseen words is still seen. Each n-gram is scaled by the logarithm of how much
likelier it is in good texts than in bad ones; a linear model with hinge loss
is then fitted to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.llm.sampling import sampled_texts
from latelake.llm.texts import kept, measured
from latelake.llm.words import NOT_SPACE, Words, byte_class, mixed, run_hashes, words

FEATURE_BITS = 18
TEXTS_PER_LABEL = 3000
PASSES = 12
COST = 1.0
_UPPER, _LETTER = byte_class((65, 90)), byte_class((65, 90), (97, 122), (128, 255))


def shapes(found: Words) -> np.ndarray:
    """A small number for the shape of each word."""
    data, starts, ends = found.data, found.starts, found.ends
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    upper = _UPPER[data[starts]].astype(np.int64) + 2 * (_UPPER[data[np.minimum(starts + 1, ends - 1)]] & (ends - starts > 1))
    close = np.where(_LETTER[last], 0, last.astype(np.int64) + 1) * 2 + (~_LETTER[before] & (ends - starts > 1))
    repeats = np.zeros(len(starts), np.int64)
    repeats[1:] = found.hashes[1:] == found.hashes[:-1]
    repeats[found.bounds[:-1][np.diff(found.bounds) > 0]] = 0
    return (close * 4 + upper) * 2 + repeats


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, ascending, and their bounds by text."""
    found = words(texts, NOT_SPACE)
    owner = found.owner()
    shape = mixed(shapes(found).astype(np.uint64))
    grams = []
    for kind, (hashes, longest) in enumerate(((found.hashes, 2), (shape, 3))):
        for length in range(1, longest + 1):
            runs = run_hashes(hashes, length) + np.uint64(kind * 8 + length)
            whole = owner[: len(runs)] == owner[length - 1 :]
            number = mixed(runs[whole]) >> np.uint64(64 - FEATURE_BITS)
            grams.append((owner[: len(runs)][whole] << FEATURE_BITS) | number.astype(np.int64))
    distinct = np.unique(np.concatenate(grams))
    return distinct & ((1 << FEATURE_BITS) - 1), np.searchsorted(distinct >> FEATURE_BITS, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature before and after scaling to unit length, and the curve from margin to score."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The signed distance of each text from the border between the labels."""
        sums = np.r_[0.0, np.cumsum((self.ratios * self.weights[:-1])[numbers])]
        squares = np.r_[0.0, np.cumsum((self.ratios**2)[numbers])]
        norm = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 1e-12))
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / norm + self.weights[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance from 0 to 1 that each text is good."""
        return _logistic(self.slope * self.margins(*features(texts)) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share of good and of bad texts, smoothed by one."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def hinge_weights(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of least hinge loss, one dual variable at a time; the last weight is the constant's."""
    weights, duals = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    # Both labels weigh the same, however many texts each has.
    limits = np.where(good, len(good) / 2 / max(good.sum(), 1), len(good) / 2 / max((~good).sum(), 1)) * COST
    values = [ratios[row] / max(np.sqrt((ratios[row] ** 2).sum()), 1e-6) for row in rows]
    norms = [1 + (value**2).sum() for value in values]
    random = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            dual = min(max(duals[i] - slack / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                change = (dual - duals[i]) * signs[i]
                weights[rows[i]] += change * values[i]
                weights[-1] += change
                duals[i] = dual
    return weights


def score_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, found by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(curve @ x)
        curve -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * (curve - [1, 0]))
    return float(max(curve[0], 1e-3)), float(curve[1])


def learn_quality(texts: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit a model to texts that ``labels`` marks as 1 (good) or 0 (bad).

    Up to 3000 distinct texts of each label are drawn. A quarter of them does
    not shape the weights, but the curve that turns margins into scores. Other
    labels, null labels and null texts teach nothing; without both labels
    every text scores the share of good ones, or one half.
    """
    drawn = sampled_texts(texts, label, TEXTS_PER_LABEL, text, labels.where(F.col(label).isin(0, 1)), key)

    def measure(texts: pa.Array) -> list[pa.Array]:
        numbers, bounds = features(texts)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32()))]

    found = sorted(((list(r.features), r.label) for r in measured(drawn, "label", "text", measure, "features array<int>").collect()))
    rows, good = [np.array(f, np.int64) for f, _ in found], np.array([label == 1 for _, label in found], bool)
    if not (good.any() and (~good).any()):
        flat = np.zeros(1 << FEATURE_BITS)
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(flat, np.append(flat, 0.0), 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 4 == 3
    fit = [row for row, out in zip(rows, held) if not out]
    ratios = count_ratios(fit, good[~held])
    model = QualityModel(ratios, hinge_weights(fit, good[~held], ratios), 1.0, 0.0)
    rest = [row for row, out in zip(rows, held) if out]
    margins = model.margins(np.concatenate([*rest, np.zeros(0, np.int64)]), np.r_[0, np.cumsum([len(r) for r in rest], dtype=np.int64)])
    return QualityModel(ratios, model.weights, *score_curve(margins, good[held]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The quality of every whole text: key, score (0 to 1, higher is better) and predicted (0 or 1).

    ``predicted`` is 1 from a score of ``threshold`` on. Null and empty texts
    have no features and score by the constant alone. Each row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(texts: pa.Array) -> list[pa.Array]:
        scores = shared.value.scores(texts)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return measured(docs, key, text, measure, "score double, predicted int")


def of_good_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return kept(docs, text, lambda texts: pa.array(shared.value.scores(texts) >= threshold))
