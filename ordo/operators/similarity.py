"""Joins of rows that are alike but not equal: sets that overlap, texts one typing error apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.operators.joins import split_join
from ordo.session import checkpoint_root
from ordo.sources.tables import checkpoint_table

#: Columns of 64 bits each that tell sets apart.
BITS = ("_b0", "_b1", "_b2", "_b3")


def similar_set_pairs(sets: DataFrame, group: Sequence[str], set_col: str = "items", percent: int = 80, suffixes=("_a", "_b")) -> DataFrame:
    """Pairs of different sets that share at least ``percent`` of all items in either.

    ``sets`` has one row per group with its distinct items. Equal sets are one
    set, named by its smallest group, so a set held by a million groups adds
    no pairs. Items are numbered from the rarest on, and each set lists them in
    this order; two similar sets then share one of the first few, so only
    these are joined. Sets meet there as their size and 256 bits, each telling
    whether an odd number of items fall on it: bits that differ need as many
    items that differ, so hardly any but similar sets are compared in full.
    Returns the group columns of both, ``n_items`` of both and ``n_shared``.
    Empty and null sets are similar to none.
    """
    checkpoint_root(sets.sparkSession)
    different = checkpoint_table(sets.groupBy(set_col).agg(F.min(F.struct(*group)).alias("_m")))  # read twice below
    items = different.select("_m", F.explode(set_col).alias("_x"))
    numbers = items.groupBy(F.struct("_x").alias("_x")).count().orderBy("count", "_x").select("_x", F.monotonically_increasing_id().alias("_i"))
    numbered = split_join(items.withColumn("_x", F.struct("_x")), numbers.checkpoint(), ["_x"]).withColumn("_at", F.pmod(F.xxhash64("_i"), F.lit(64 * len(BITS))))
    odd = [F.bit_xor(F.expr(f"if(_at div 64 = {k}, shiftleft(1L, int(_at % 64)), 0L)")).alias(c) for k, c in enumerate(BITS)]
    listed = numbered.groupBy("_m").agg(F.sort_array(F.collect_list("_i")).alias("_s"), *odd)
    listed = listed.select(F.monotonically_increasing_id().alias("_n"), "*", F.size("_s").alias("_size")).checkpoint()

    def first(x: str, shared: Column) -> DataFrame:
        """The first items of each set, one of which it shares with any set that has ``shared`` items in common with it."""
        few = F.slice("_s", 1, F.col("_size") - F.ceil(shared).cast("int") + 1)
        return listed.select(F.explode(few).alias("_t"), *(F.col(c).alias(c + x) for c in ("_n", "_size", *BITS)))

    size, sizes = F.col("_size"), F.col("_size_l") + F.col("_size_s")
    large, small = first("_l", size * percent / 100), first("_s", size * (2 * percent) / (100 + percent))
    differ = sum((F.bit_count(F.col(c + "_l").bitwiseXOR(F.col(c + "_s"))) for c in BITS), F.lit(0))
    in_order = F.struct("_size_l", "_n_l") > F.struct(F.col("_size_s").alias("_size_l"), F.col("_n_s").alias("_n_l"))
    alike = (F.col("_size_s") * 100 >= F.col("_size_l") * percent) & (differ * (100 + percent) <= sizes * (100 - percent))
    met = large.join(small, "_t").where(in_order & alike).select("_n_l", "_n_s").distinct()

    for x in ("_l", "_s"):
        met = met.join(listed.select(F.col("_n").alias("_n" + x), F.struct("_m", "_s").alias("_set" + x)), "_n" + x)
    a, b = F.least("_set_l", "_set_s"), F.greatest("_set_l", "_set_s")  # the smaller group first
    pairs = met.select(a.alias("_a"), b.alias("_b")).withColumn("n_shared", F.size(F.array_intersect("_a._s", "_b._s")))
    n = [F.size("_a._s"), F.size("_b._s")]
    return pairs.where(F.col("n_shared") * (100 + percent) >= (n[0] + n[1]) * percent).select(
        *(F.col(f"{side}._m.{c}").alias(c + x) for side, x in zip(("_a", "_b"), suffixes) for c in group), *(k.alias("n_items" + x) for k, x in zip(n, suffixes)), "n_shared"
    )


def one_edit_apart(values: DataFrame, column: str, suffixes=("_a", "_b")) -> DataFrame:
    """Pairs of different texts that one inserted, deleted changed or moved character turns into each other.

    Every text is listed as it is and with each character deleted; texts one
    edit apart have one of these forms in common. What meets there is then
    compared in full. Each pair is returned once, the smaller text first.
    Nulls are in no pair.
    """
    texts = values.select(F.col(column).alias("_v")).where("_v is not null").distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length("_v"), F.lit(1))), lambda i: F.concat(F.substring(F.col("_v"), F.lit(1), i - 1), F.substring(F.col("_v"), i + 1, F.length("_v"))))
    forms = texts.select("_v", F.explode(F.array_distinct(F.concat(F.array("_v"), shorter))).alias("_form"))
    a, b = (forms.select("_form", F.col("_v").alias(column + x)) for x in suffixes)
    x, y = (F.col(column + x) for x in suffixes)
    moved = (F.length(x) == F.length(y)) & (F.array_sort(F.split(x, "")) == F.array_sort(F.split(y, "")))
    return a.join(b, "_form").where(x < y).where((F.levenshtein(x, y) == 1) | moved).select(x, y).distinct()
