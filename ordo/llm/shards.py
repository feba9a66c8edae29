"""Random order for records that do not fit in memory, dealt into shards of equal row counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts of a bucket add up to about this many bytes, so that one task can hold it.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put ``docs`` in random order and cut the order into ``shards``: adds ``shard`` and ``slot``.

    Works in two passes. The first scatters the rows over buckets small
    enough for memory by a seeded hash of doc_id and text. The second
    shuffles each bucket (Fisher-Yates, seeded by the bucket's number). The
    buckets in turn form the whole order, and each shard is an even cut of
    it: row counts differ by at most one, and ``slot`` counts from 0 within a
    shard. The same rows and seed give the same order on any cluster, also
    when a task runs again.

    Null texts and ids are scattered like others; fully equal rows share a
    bucket. Columns already named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(key, F.lit(buckets)).alias("_bucket")
    counts = docs.select(bucket).groupBy("_bucket").count()
    # One row per bucket: a sum over all of them in one task stays small.
    starts = counts.select("_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_start"), F.sum("count").over(Window.partitionBy()).alias("_rows"))
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    names = docs.columns

    def deal(rows: pa.Table) -> pa.Table:  # Arrow keeps every value as it is
        number, start, n = (rows[c][0].as_py() for c in ("_bucket", "_start", "_rows"))
        order = np.argsort(rows["_key"].to_numpy(), kind="stable")
        np.random.default_rng([seed & 0xFFFFFFFF, number]).shuffle(order)
        place = start + np.arange(len(rows), dtype=np.int64)
        shard = ((place + 1) * shards - 1) // n
        out = rows.select(names).take(pa.array(order))
        return out.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(place - shard * n // shards))

    scattered = docs.select("*", key.alias("_key"), bucket).join(starts, "_bucket")
    return scattered.groupBy("_bucket").applyInArrow(deal, schema)


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write the shuffled ``docs`` as Parquet with a folder for each shard, and read them back."""
    dealt = shuffle_into_shards(docs, **options)
    dealt.write.mode("errorifexists").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)  # given, as an empty table leaves no file to tell it
