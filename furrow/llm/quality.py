"""Text quality by a generalised additive model with pairwise interactions.

Boosting visits one feature after the other and fits a shallow tree to what
the model still gets wrong, so every feature ends with a lookup table over its
bins; then the pairs that explain most of the rest get tables over two
features. A score is the sum of the table entries of a text's bins.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from furrow.llm.batches import with_python_columns
from furrow.llm.training import MAX_EXAMPLES, labelled_examples

FEATURES = ("log_words", "word_length", "symbols", "upper_case", "digits", "distinct_words", "commonest_word",
            "commonest_pair", "symbol_words", "log_line_words", "repeated_lines", "sentence_ends", "beyond_ascii",
            "repeated_neighbours")
BINS = 48
PAIR_BINS = 12
ROUNDS = 250
PAIRS = 6
LEARNING_RATE = 0.1
MIN_LEAF = 10.0

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_ASCII = bytes(range(128))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"?-()")


def text_features(text: str | None) -> list[float]:
    """Shares and counts that describe the form of a whole text, in the order of ``FEATURES``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    size, n = max(len(data), 1), max(len(words), 1)
    counts, pairs = Counter(words), Counter(zip(words, words[1:]))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(kind: bytes) -> float:
        return (len(data) - len(data.translate(None, kind))) / size

    return [
        math.log1p(len(words)), size / n, share(_SYMBOLS), share(_UPPER), share(_DIGITS),
        # Long texts repeat more words, so distinct words are taken against a power of the length.
        len(counts) / n ** 0.8, max(counts.values(), default=0) / n, max(pairs.values(), default=0) / n,
        sum(c for w, c in counts.items() if not w.strip(_SYMBOLS)) / n, math.log1p(n / max(len(lines), 1)),
        1 - len(set(lines)) / max(len(lines), 1), data.count(b".") / n, 1 - share(_ASCII),
        sum(c for (a, b), c in pairs.items() if a == b) / n]


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Values per bin of a tree with at most ``leaves`` leaves, grown by the best split each time."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def best(a: int, b: int) -> tuple[float, int]:
        cuts = np.arange(a + 1, b)
        left, right = h[cuts] - h[a], h[b] - h[cuts]
        gain = (g[cuts] - g[a]) ** 2 / (left + 1) + (g[b] - g[cuts]) ** 2 / (right + 1) - (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
        gain = np.where((left >= MIN_LEAF / 4) & (right >= MIN_LEAF / 4), gain, -1)
        return (float(gain.max()), int(cuts[gain.argmax()])) if len(cuts) else (-1.0, a)

    spans = [(0, len(gradient))]
    while len(spans) < leaves:
        (gain, cut), at = max((best(*s), i) for i, s in enumerate(spans))
        if gain <= 0:
            break
        a, b = spans[at]
        spans[at:at + 1] = [(a, cut), (cut, b)]
    values = np.zeros(len(gradient))
    for a, b in spans:
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best tree that cuts each of two features once, and its gain."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = [(x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1],
                x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1]) for x in (g, h)]
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*corners, strict=True)) - g[-1, -1] ** 2 / (h[-1, -1] + 1)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = [a[i, j] / (b[i, j] + 1) for a, b in zip(*corners, strict=True)]
    values = np.empty(gradient.shape)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaf
    return values, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Log-odds as a sum of lookup tables over single features and pairs of features."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, rows[:, i], side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.pair_edges[i], rows[:, i], side="right"),
                           np.searchsorted(self.pair_edges[j], rows[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Boost tables for each feature in turn, then for the ``pairs`` of features with the largest gain left."""
    base = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(math.log(base / (1 - base)))
    if not len(labels) or labels.min() == labels.max():
        return model
    cut = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) for x in rows.T]
    model.edges, model.pair_edges = cut(BINS), cut(PAIR_BINS)
    at = [np.searchsorted(e, x, side="right") for e, x in zip(model.edges, rows.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.intercept)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = rest()
            step = LEARNING_RATE * _tree(np.bincount(at[i], gradient, len(table)), np.bincount(at[i], weight, len(table)), 3)
            table += step
            total += step[at[i]]

    coarse = [np.searchsorted(e, x, side="right") for e, x in zip(model.pair_edges, rows.T, strict=True)]
    sizes = [len(e) + 1 for e in model.pair_edges]

    def grids(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell, shape = coarse[i] * sizes[j] + coarse[j], (sizes[i], sizes[j])
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in rest())

    usable = [i for i, n in enumerate(sizes) if n > 1]
    chosen = sorted(combinations(usable, 2), key=lambda p: -_pair_tree(*grids(*p))[1])[:pairs]
    model.pairs = [(i, j, np.zeros((sizes[i], sizes[j]))) for i, j in chosen]
    for _ in range(rounds // 5):
        for i, j, table in model.pairs:
            step = LEARNING_RATE * _pair_tree(*grids(i, j))[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, *, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", max_examples: int = MAX_EXAMPLES) -> AdditiveModel:
    """Fit the model on at most ``max_examples`` labelled documents; only their features reach the driver.

    Without labels, or with one label only, every text gets that label's smoothed rate.
    """
    examples = labelled_examples(documents, labels, label_column, id_column=id_column, text_column=text_column,
                                 max_examples=max_examples)
    rows = with_python_columns(examples.select("id", "label", "text"), ["text"], "features array<double>",
                               lambda texts: ([text_features(t) for t in texts],), drop=("text",)).collect()
    rows.sort(key=lambda r: (r["id"], r["features"]))
    return fit_additive_model(np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES)),
                              np.array([r["label"] for r in rows], float))


def score_quality(documents: DataFrame, model: AdditiveModel, *, text_column: str = "text",
                  drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability of good quality, to each document; missing texts count as empty."""
    held = documents.sparkSession.sparkContext.broadcast(model)
    return with_python_columns(
        documents, [text_column], "score double",
        lambda texts: (held.value.score(np.array([text_features(t) for t in texts])).tolist(),), drop=drop)
