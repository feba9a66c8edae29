"""The corpus operators bound to tables stored as ``<root>/<table>.parquet``.

Each job takes (spark, root), applies its operator to the whole table with the
parameters used in production, and returns one row per record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.llm import collocations, decontaminate, languages, licenses, mixing, pages, personal_data, quality_model, quality_rules, shards, simhash, tokens
from ordo.session import new_run_dir
from ordo.sources.tables import table_path

#: Share of tokens wanted from each domain.
DOMAIN_WEIGHTS = {"clean": 0.9, "low_quality": 0.08, "toxic": 0.02}
SHARDS = 8


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _part(parts: int) -> Column:
    """Which of ``parts`` a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Documents with license notices: the licenses and where each stands."""
    found = licenses.find_licenses(_read(spark, root, "documents"))
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.sort_array(F.collect_list(F.struct("start", "end", "license", "reduction", "changes"))).alias("notices"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, with its length in code points."""
    found = pages.extract_main_text(_read(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_shared")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document holds, where, and a digest of the spans found by format."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate((*personal_data.KINDS, personal_data.SECRET)) for x in (kind, i)))
    both = F.transform(F.concat("base", "found"), lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    return found.select(
        "doc_id", *map(of_kind, personal_data.KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.when(F.size("found") == 0, F.col("base")).otherwise(F.transform(F.sort_array(both), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))).alias("spans"),
        (F.size("base") + F.size("found")).cast("bigint").alias("n_spans"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = quality_rules.judge_quality(_read(spark, root, "documents"), _read(spark, root, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def labelled_domains(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """``doc_id, text, domain`` of the labelled documents: toxic, low_quality or clean."""
    domain = F.expr("case when toxic = 1 then 'toxic' when quality = 0 then 'low_quality' when quality = 1 then 'clean' end")
    return docs.select("doc_id", "text").join(_read(spark, root, "labels").select("doc_id", domain.alias("domain")).distinct(), "doc_id").select("doc_id", "text", "domain")


def mix_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's domain posteriors, its rate, and whether the mix takes it."""
    docs = _read(spark, root, "documents")
    return mixing.mix_documents(docs, labelled_domains(spark, root, docs), DOMAIN_WEIGHTS, repeat=True).drop("text_hash")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    return decontaminate.contaminated_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    labelled = docs.select("doc_id", "text").where(_part(5) != 0).join(labels.select("doc_id", "quality"), "doc_id")
    found = quality_model.score_quality(docs, quality_model.fit_quality(labelled))
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents in random order as shards of equal row counts; returns where each went."""
    written = shards.write_shards(_read(spark, root, "documents"), new_run_dir(spark, "shuffled_shards"), shards=SHARDS)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is given."""
    docs = _read(spark, root, "documents")
    found = languages.detect_languages(docs, languages.fit_languages(docs.where(_part(4) != 2)), spans=True)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all texts as token ids to compressed shards; returns each document's place and checksum as read back.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.read_token_spans(tokens.write_token_shards(_read(spark, root, "documents"), new_run_dir(spark, "token_shards"), vocabulary))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.best_phrases(_read(spark, root, "documents"))
