"""Hashed character n-grams of words and class models counted from them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: n-grams fall into this many buckets, so a model's size does not depend on the corpus.
BUCKETS = 1 << 16
EDGE = 2  # a code point that no word holds; marks the start and end of a word


def word_ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 1- to 4-grams of all ``words``, and the index of the word each belongs to."""
    code = np.frombuffer((chr(EDGE) + chr(EDGE).join(words) + chr(EDGE)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edge = code == EDGE
    word = np.cumsum(edge) - 1
    buckets, owners = [], []
    for n in (1, 2, 3, 4):
        m = len(code) - n + 1
        if m <= 0:
            break
        inner = np.zeros(m, bool)
        for i in range(1, n - 1):
            inner |= edge[i : i + m]
        ok = ~inner
        if n <= 2:  # a lone edge, or an edge beside an edge, says nothing
            ok &= ~(edge[:m] & edge[n - 1 : n - 1 + m])
        h = np.full(m, n, np.uint64)
        for i in range(n):
            h = (h ^ code[i : i + m]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        buckets.append((h[ok] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[:m][ok])
    return np.concatenate(buckets), np.concatenate(owners)


def count_by_class(labelled: DataFrame, split) -> DataFrame:
    """``label, bucket, n``: how often each n-gram bucket occurs in the words of each label's texts.

    ``labelled`` has ``text`` and ``label``. Every task adds up its own texts
    first, so at most one row per label and bucket leaves it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for label, texts in b.groupby("label")["text"]:
                words, times = np.unique(np.array([w for t in texts for w in split(t)] or [""], dtype=object), return_counts=True)
                at, owner = word_ngrams(list(words))
                total[label] = total.get(label, 0) + np.bincount(at, weights=times[owner], minlength=BUCKETS)
        for label, counts in total.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"label": label, "bucket": at, "n": counts[at].astype(np.int64)})

    parts = labelled.select("text", "label").where("text is not null and label is not null").mapInPandas(run, "label string, bucket bigint, n bigint")
    return parts.groupBy("label", "bucket").sum("n").withColumnRenamed("sum(n)", "n")


def log_odds(counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Labels in order, and for each bucket and label the log of its share over its mean share in all labels."""
    labels = sorted(counts["label"].unique())
    table = np.full((BUCKETS, len(labels)), 0.5)
    table[counts["bucket"], counts["label"].map({x: i for i, x in enumerate(labels)})] += counts["n"]
    logs = np.log(table / table.sum(axis=0))
    return labels, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def word_scores(words: Sequence[str], odds: np.ndarray) -> np.ndarray:
    """One row per word: the mean of its n-grams' log odds for each label, times its letters."""
    at, owner = word_ngrams(words)
    n = len(words)
    total = np.stack([np.bincount(owner, weights=odds[at, j], minlength=n)[:n] for j in range(odds.shape[1])], axis=1)
    return total / 4
