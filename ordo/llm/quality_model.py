"""A quality score for documents: an additive model whose parts are lookup tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The model is fitted on about this many labelled documents at most.
FIT_DOCUMENTS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 50, 0.15

FEATURES = (
    "log_words", "word_length", "symbols", "exclamations", "capitals", "digits", "stops",
    "distinct_words", "distinct_pairs", "stutter", "distinct_lines", "line_length", "short_words",
)
_SYMBOLS = np.array([ord(c) for c in "#*$%&|<>~^=_{}[]\\@+"])
_CAPITALS = np.array([c for c in range(256) if chr(c).isupper()])


def text_features(text: str | None) -> list[float]:
    """One value for each of FEATURES, from the text alone; all 0 for a text without words."""
    words = text.split() if text else []
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    chars = np.bincount(np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 256), minlength=257)
    lines = [x for x in text.split("\n") if x.strip()]
    sizes = list(map(len, words))
    letters = sum(sizes)
    root = n**0.5  # distinct shares fall with length even in good text; a stretch of the text's root does less
    return [
        float(np.log(n)), letters / n, chars[_SYMBOLS].sum() / n, chars[33] / n, chars[_CAPITALS].sum() / letters,
        chars[48:58].sum() / letters, (chars[46] + chars[44]) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), min(n / len(lines), 50 + root), sum(s <= 3 for s in sizes) / n,
    ]


@dataclass
class AdditiveModel:
    """score = logistic(base + one table per feature + one table per chosen pair of features)."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], side="right")]
        coarse = {j: np.searchsorted(self.pair_edges[j], x[:, j], side="right") for j in {j for p in self.pairs for j in p}}
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.array([])


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to cut a histogram of gradients in two, and what it gains."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree over bins, as the value of each bin."""
    gain, at = _cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-6:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along the first feature, then one along the second on each side."""
    _, at = _cut(g.sum(axis=1), h.sum(axis=1))
    parts = [(g[:at], h[:at]), (g[at:], h[at:])] if at else [(g, h)]
    gain = sum(_cut(a.sum(axis=0), b.sum(axis=0))[0] for a, b in parts)
    return gain, np.concatenate([np.broadcast_to(_tree(a.sum(axis=0), b.sum(axis=0), 1), a.shape) for a, b in parts])


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost one feature after the other, again and again, then the pairs that still explain most."""
    n, k = x.shape
    prior = (y.sum() + 1) / (n + 2)
    edges, coarse_edges = [_edges(x[:, j], BINS) for j in range(k)], [_edges(x[:, j], PAIR_BINS) for j in range(k)]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, [np.zeros(len(e) + 1) for e in edges], coarse_edges)
    if not n or y.min() == y.max():
        return model
    fine = [np.searchsorted(edges[j], x[:, j], side="right") for j in range(k)]
    total = np.full(n, model.base)

    def gradients(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for j in range(k):
            step = RATE * _tree(*gradients(fine[j], len(model.tables[j])), depth=2)
            model.tables[j] += step
            total += step[fine[j]]

    shape = [len(e) + 1 for e in coarse_edges]
    coarse = [np.searchsorted(coarse_edges[j], x[:, j], side="right") for j in range(k)]
    cell = {(i, j): coarse[i] * shape[j] + coarse[j] for i, j in combinations(range(k), 2)}
    grid = lambda p: [a.reshape(shape[p[0]], shape[p[1]]) for a in gradients(cell[p], shape[p[0]] * shape[p[1]])]
    for p in sorted(cell, key=lambda p: -_pair_tree(*grid(p))[0])[:PAIRS]:
        model.pairs[p] = np.zeros((shape[p[0]], shape[p[1]]))
    for _ in range(PAIR_ROUNDS):
        for p, table in model.pairs.items():
            step = RATE * _pair_tree(*grid(p))[1]
            table += step
            total += step.ravel()[cell[p]]
    return model


def fit_quality(labelled: DataFrame, max_documents: int = FIT_DOCUMENTS) -> AdditiveModel:
    """Learn from ``doc_id``, ``text`` and ``quality`` (1 or 0) of ``labelled``; rows with a null label are ignored.

    Beyond ``max_documents`` rows, an even sample of about that many is used,
    chosen by a hash of id and text, so copies are thinned like other rows. Only their features reach the driver.
    Without labels, or with one kind only, every text gets the same score.
    """
    rows = labelled.select("doc_id", "text", F.col("quality").cast("double").alias("y")).where("quality is not null")
    n = rows.count()
    if n > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < round(1_000_000 * max_documents / n))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"y": b["y"], "x": [text_features(t) for t in b["text"]]})

    found = rows.select("text", "y").mapInPandas(run, "y double, x array<double>").toPandas()
    found = found.assign(key=found["x"].map(tuple)).sort_values(["key", "y"])  # the same sums whatever order rows arrive in
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_additive(x, found["y"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for every row: how likely the text is a good one, from 0 to 1.

    Null, empty and blank texts get the score of a text without words. Only
    ``doc_id`` and ``text`` are read; repeated rows are scored alike.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array([text_features(t) for t in b["text"]], dtype=float).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": model.score(x)})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
