"""Documents drawn so that their expected tokens match target weights of domains."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.llm.words import words
from ordo.session import checkpoint_root

#: The classifier is fitted on about this many labelled documents at most.
FIT_DOCUMENTS = 20_000
#: Steps end when the totals are this close to the targets, as a share of them, or when so many in a row bring them no closer.
TOLERANCE, PATIENCE = 0.002, 8


def fit_domains(labelled: DataFrame, max_documents: int = FIT_DOCUMENTS) -> PipelineModel | None:
    """A classifier of texts learned from ``doc_id``, ``text`` and ``domain``; None if there are fewer than two domains.

    Texts are bags of hashed words and runs of other characters. Beyond
    ``max_documents`` rows, an even sample of about that many is used,
    chosen by a hash of id and text, so copies are thinned like other rows.
    """
    rows = labelled.select("doc_id", "text", "domain").where("domain is not null")
    found = rows.groupBy("domain").count().collect()
    n = sum(r["count"] for r in found)
    if len(found) < 2:
        return None
    if n > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < round(1_000_000 * max_documents / n))
    return Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 13, binary=True),
        LogisticRegression(maxIter=25, regParam=0.002, family="multinomial"),
    ]).fit(rows.select("domain", _tokens().alias("words")))


def _tokens() -> Column:
    """Words in lower case, and runs of other characters than full stops and commas as words of their own."""
    return words(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s.,]+", " $0 "), ".,")


def domain_posteriors(docs: DataFrame, model: PipelineModel) -> tuple[list[str], DataFrame]:
    """The domains in order, and ``doc_id, text_hash, tokens, p``: words of each text and its probability for each domain."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _tokens().alias("words"))
    for stage in model.stages[1:]:
        rows = stage.transform(rows)
    tokens = F.size("words").cast("double")
    return list(model.stages[0].labels), rows.select("doc_id", "text_hash", tokens.alias("tokens"), vector_to_array("probability").alias("p"))


def _rates(p: np.ndarray, steps: list[np.ndarray], max_rate: float) -> np.ndarray:
    """Rates after the given steps: each moves a document against its posteriors and back into its bounds."""
    rate = np.ones(len(p))
    for step in steps:
        rate = np.clip(rate - p @ step, 0.0, max_rate)
    return rate


def fit_rates(posteriors: DataFrame, domains: list[str], weights: Mapping[str, float], repeat: bool = False) -> DataFrame:
    """Add ``rate``: how often to take each document so that domain tokens meet the targets.

    A document adds its tokens to each domain by its posterior. The rates
    minimise the squared distance between those totals and the targets by
    projected gradient from rate 1; the bounds of the rates are the
    projection. A step sends one small vector to the documents and sums one
    vector from them, so nothing but totals per domain reaches the driver.
    The gradient is scaled by 1 / tokens, so a long text is not moved more,
    and by the covariance of the posteriors: that of documents between their
    bounds while this brings the totals closer, else that of all documents,
    with which a full step is always safe.

    ``weights`` are the wanted shares of tokens; a domain not named gets 0.
    The domain of the largest weight is kept whole and fixes the total. With
    ``repeat`` rates may exceed 1, so that all shares are met. Without it no
    document counts more than once, and domains that hold less than their
    share are kept whole. Steps go on until the targets are met or come no closer.
    """
    k = len(domains)
    share = np.array([float(weights.get(d, 0)) for d in domains])
    if share.sum() <= 0:
        raise ValueError("weights name none of the domains")
    share /= share.sum()
    table = posteriors.checkpoint()
    taken: list[np.ndarray] = []
    max_rate = np.inf if repeat else 1.0

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, spread = np.zeros(k), np.zeros((k, k))
        for b in batches:
            p, tokens = np.stack(b["p"].to_numpy()), b["tokens"].to_numpy()
            rate = _rates(p, taken, max_rate)
            total += (tokens * rate) @ p
            free = ((rate > 0) & (rate < max_rate)) | (not taken)
            spread += (p[free] * tokens[free, None]).T @ p[free]
        yield pd.DataFrame({"i": range(k + k * k), "x": np.concatenate([total, spread.ravel()])})

    def sums() -> tuple[np.ndarray, np.ndarray]:
        rows = table.select("tokens", "p").mapInPandas(add_up, "i int, x double").groupBy("i").agg(F.sum("x")).collect()
        found = np.zeros(k + k * k)
        for i, x in rows:
            found[i] = x
        return found[:k], found[k:].reshape(k, k)

    totals, spread = sums()
    if totals.sum() > 0:
        target = share * totals[share.argmax()] / share.max()
        if not repeat:
            target = np.minimum(target, totals)
        everyone, best, idle = spread, np.inf, 0
        while (error := np.abs(totals - target).sum()) > TOLERANCE * target.sum() and idle < PATIENCE:
            scale = spread if error < best else everyone
            idle = 0 if error < 0.99 * best else idle + 1
            best = min(best, error)
            taken.append(np.linalg.pinv(scale + 1e-3 * everyone) @ (totals - target))
            totals, spread = sums()

    def add_rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(rate=_rates(np.stack(b["p"].to_numpy()), taken, max_rate) if len(b) else [])

    kind = T.StructType([*table.schema.fields, T.StructField("rate", T.DoubleType())])
    return table.mapInPandas(add_rate, kind)


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], seed: int = 0, repeat: bool = False) -> DataFrame:
    """``doc_id, text_hash, tokens, posteriors, rate, taken`` for every document.

    A document is ``taken`` if a number from 0 to 1, drawn by a hash of seed,
    doc_id and text, lies below its rate; expected tokens per domain then
    meet the targets. Rates above 1, which only ``repeat`` allows, say how
    often to take a document (see ``fit_rates``). Null and empty texts have no tokens and the posteriors
    of an empty text. Repeated rows are taken together. If ``labelled``
    (``doc_id, text, domain``) holds fewer than two domains, every document is taken.
    """
    checkpoint_root(docs.sparkSession)
    model = fit_domains(labelled)
    if model is None:
        none = F.create_map().cast("map<string,double>")
        return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(_tokens()).cast("double").alias("tokens"), none.alias("posteriors"), F.lit(1.0).alias("rate"), F.lit(True).alias("taken"))
    domains, table = domain_posteriors(docs, model)
    rated = fit_rates(table, domains, weights, repeat)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    posteriors = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("p")).alias("posteriors")
    return rated.select("doc_id", "text_hash", "tokens", posteriors, "rate", (draw < F.col("rate")).alias("taken"))


def draw_mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with all their columns; none is repeated, so scarce domains stay below their share."""
    left = mix_documents(docs, labelled, weights, seed).where("not taken").select(F.struct("doc_id", "text_hash").alias("_left")).distinct()
    return docs.join(left, F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")) == left["_left"], "left_anti")
