"""Set-valued operators: distinct counts, arg-max with ties, division, equal sets.

All are compositions of aggregations and equi-joins. None uses a cross join or
a correlated subquery over all pairs: "for every item" becomes a count
compared with the divisor's size, "the largest" becomes an equi-join on the
one-row maximum, and "the same set" becomes grouping on the canonical
(sorted, distinct) set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordo.operators.joins import split_join


def _cols(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def item_value(items: Sequence[str]) -> Column:
    """One item as a value: the column itself, or a struct for a composite item.

    A struct keeps tuples with a null part, as a SQL row value does; counting
    several columns directly would drop them.
    """
    items = _cols(items)
    return F.col(items[0]) if len(items) == 1 else F.struct(*[F.col(c) for c in items])


def distinct_count(df: DataFrame, group: Sequence[str], items: Sequence[str], name: str = "n_items") -> DataFrame:
    """Exact number of distinct item values per group (nulls in a one-column item are not counted).

    Planned as two aggregations, on (group, item) and then on group, so a hot
    group is combined map-side in parallel.
    """
    return df.groupBy(*_cols(group)).agg(F.count_distinct(item_value(items)).alias(name))


def keep_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest; all ties kept, nothing for empty input.

    The maximum is one row, so it is broadcast and joined by equality; no
    window over the whole table and no cross join.
    """
    top = df.agg(F.max(value).alias(value))
    return df.join(F.broadcast(top), on=value, how="inner").select(*df.columns)


def argmax_distinct(df: DataFrame, group: Sequence[str], items: Sequence[str], name: str = "n_items") -> DataFrame:
    """Groups with the most distinct items, every tie kept."""
    return keep_max(distinct_count(df, group, items, name), name)


def relational_division(
    candidates: DataFrame, facts: DataFrame, divisor: DataFrame, group: Sequence[str], items: Sequence[str]
) -> DataFrame:
    """Candidates holding every divisor item in ``facts``; extra items allowed.

    Counting division: facts are cut to divisor items by a semi join, distinct
    items are counted per group, and a candidate qualifies when its count
    equals the divisor's size. An empty divisor lets every candidate through.
    ``candidates`` has the ``group`` columns; ``facts`` has group and item
    columns; ``divisor`` has the item columns.
    """
    group, items = _cols(group), _cols(items)
    div = divisor.select(*items).distinct()
    size = div.agg(F.count(F.lit(1)).alias("_need"))
    hits = distinct_count(facts.select(*group, *items).join(div, on=items, how="left_semi"), group, items, "_have")
    return (
        candidates.select(*group)
        .join(hits, on=group, how="left")
        .withColumn("_have", F.coalesce("_have", F.lit(0)))
        .join(F.broadcast(size), F.col("_have") == F.col("_need"), "inner")
        .select(*group)
    )


def item_sets(df: DataFrame, group: Sequence[str], items: Sequence[str], name: str = "items") -> DataFrame:
    """Each group's canonical set: its distinct item values, sorted (binary order, field by field).

    The (group, item) pairs are made distinct first, an aggregation that
    combines map-side in generated code, so a group holding many rows sends
    only its distinct items across the shuffle; the list is then collected
    from those. A set is as large as the item domain (rooms, suppliers), not
    as the group.
    """
    group, items = _cols(group), _cols(items)
    pairs = df.select(*group, *items).distinct()
    return pairs.groupBy(*group).agg(F.sort_array(F.collect_list(item_value(items))).alias(name))


def set_classes(sets: DataFrame, group: Sequence[str], set_col: str = "items") -> DataFrame:
    """Label every group with its class of equal sets: the smallest member and the class size.

    Adds ``class_key`` (struct of the smallest member's group columns) and
    ``class_size`` to ``sets``.
    """
    group = _cols(group)
    member = F.struct(*[F.col(c) for c in group])
    classes = sets.groupBy(set_col).agg(F.min(member).alias("class_key"), F.count(F.lit(1)).alias("class_size"))
    return split_join(sets, classes, [set_col])


def equal_set_pairs(sets: DataFrame, group: Sequence[str], set_col: str = "items", suffixes=("_a", "_b")) -> DataFrame:
    """Each unordered pair of groups with equal sets once, smaller group first.

    Groups are first labelled with their class, then members of one class are
    paired by an equi-join on the class label with ``a < b`` as residual. The
    output is quadratic in a class's size by nature; adaptive skew handling
    splits a large class across tasks.
    """
    group = _cols(group)
    labelled = set_classes(sets, group, set_col).where(F.col("class_size") > 1)
    a = labelled.select(F.col("class_key").alias("_k"), F.struct(*[F.col(c) for c in group]).alias("_m_a"))
    b = labelled.select(F.col("class_key").alias("_k"), F.struct(*[F.col(c) for c in group]).alias("_m_b"))
    pairs = a.join(b, on="_k", how="inner").where(F.col("_m_a") < F.col("_m_b"))
    sa, sb = suffixes
    return pairs.select(*[F.col(f"_m_a.{c}").alias(c + sa) for c in group], *[F.col(f"_m_b.{c}").alias(c + sb) for c in group])


def at_least_k_distinct(df: DataFrame, group: Sequence[str], item: Sequence[str], k: int) -> DataFrame:
    """Groups with ``k`` or more distinct item values."""
    return distinct_count(df, group, item, "_n").where(F.col("_n") >= k).select(*_cols(group))


def child_count(parent: DataFrame, parent_key: Sequence[str], child: DataFrame, child_fk: Sequence[str], counted: Sequence[str], name: str) -> DataFrame:
    """Every parent row with the number of distinct ``counted`` values among its children; 0 when none."""
    parent_key, child_fk = _cols(parent_key), _cols(child_fk)
    counts = distinct_count(child, child_fk, counted, name).select(
        *[F.col(c).alias(p) for c, p in zip(child_fk, parent_key)], name
    )
    return parent.join(counts, on=parent_key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that ``right`` lacks (SQL ``EXCEPT``; NULLs compare equal)."""
    return left.subtract(right)
