"""Joins that stay parallel when one key holds much of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.sources.tables import checkpoint_table


def split_join(rows: DataFrame, keyed: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per key of ``cols``; ``how`` is inner or left.

    ``keyed`` usually comes from an aggregation on the same columns. Joined on
    those columns, Spark would keep the aggregation's partitions and could not
    split a hot one. Joined on a struct of them, both sides are shuffled for
    the join, and adaptive execution splits the partition of a hot key over
    many tasks. As in any join on columns, a null matches nothing.
    """
    cols = list(cols)
    key = F.struct(*(F.col(c) for c in cols)).alias("_key")
    known = keyed.where(" and ".join(f"`{c}` is not null" for c in cols))
    rest = [c for c in keyed.columns if c not in cols]
    return rows.withColumn("_key", key).join(known.select(key, *rest), "_key", how).drop("_key")


#: Hashes are cut to so many values, and a bitmap of them is kept in parts of so many bits (32 MB in all).
BITMAP_VALUES, BITMAP_PART = 1 << 28, 1 << 15


def rows_maybe_sharing(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of a large table that may have the same ``cols`` as another row; few others are among them.

    Only hashes are shuffled and counted. Those found twice are marked in a
    bitmap of at most 32 MB, which is broadcast however many they are, so
    rows that share nothing are read but not shuffled. No row that shares its
    values (nulls are equal here) is missed, but different values may have one
    hash, so an exact comparison has to follow.
    """
    hashed = F.pmod(F.xxhash64(*cols), F.lit(BITMAP_VALUES))
    part, bit = F.floor(F.col("_hash") / BITMAP_PART), F.col("_hash") % BITMAP_PART
    twice = rows.select(F.xxhash64(*cols).alias("_whole")).groupBy("_whole").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = twice.select(F.pmod("_whole", F.lit(BITMAP_VALUES)).alias("_hash")).groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    found = rows.withColumn("_hash", hashed).withColumn("_part", part).join(F.broadcast(marked), "_part")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def key_hashes(batch: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The 64-bit hashes of a batch's keys, written out, for ``rows_by_hash``."""
    return checkpoint_table(batch.select(F.xxhash64(*cols).alias("_hash")).distinct())


def rows_by_hash(rows: DataFrame, hashes: DataFrame, cols: Sequence[str], *, asked: bool = True) -> DataFrame:
    """Rows of a large table that may match a batch of keys on ``cols``, or with ``asked=False`` all others.

    No matching row is missed, but one of another key may have the same hash,
    so an exact join has to follow. Hashes take 8 bytes a key: Spark
    broadcasts those of a million keys, so the table is read but not shuffled.
    """
    how = "left_semi" if asked else "left_anti"
    return rows.withColumn("_hash", F.xxhash64(*cols)).join(hashes, "_hash", how).drop("_hash")
