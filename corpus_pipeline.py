"""Prepare a training corpus from the documents table.

Each stage takes (spark, docs, root) and returns the documents that go on,
with all their columns; the last one adds the shard and place of each. ``run``
writes what a stage returns as Parquet under the session's output folder and
hands the next stage the files, so a lost executor never repeats more than one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordo.llm import decontaminate, jobs, languages, mixing, shards, simhash
from ordo.session import new_run_dir
from ordo.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a language that the documents' own labels teach."""
    return languages.keep_languages(docs, languages.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return simhash.one_per_class(docs, words_per_shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, also with other names and numbers."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thin out toxic and low-quality documents that hold more than their target share of tokens; clean ones all stay."""
    return mixing.draw_mix(docs, jobs.labelled_domains(spark, root, docs), jobs.DOMAIN_WEIGHTS)


def shuffle_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in random order, dealt into shards of equal row counts."""
    return shards.shuffle_into_shards(docs, jobs.SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", shuffle_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the shuffled corpus as written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    out = new_run_dir(spark, "corpus_pipeline")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{i}_{name}"
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
