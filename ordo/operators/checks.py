"""Integrity checks that return violations as DataFrames.

Every check scans whole tables and returns one violation row per failing row
(and per failing column, for value rules) in one schema:
``rule, table_name, column_name, row_key, message``. Checks never raise on
bad data, so a batch can be audited and its rejects kept.

Row rules (formats, minimums, lengths, required values) are column
expressions: all rules of a table run in a single pass over it. Key,
uniqueness and reference rules need one aggregation or anti join each; they
aggregate before any join-back so that a hot key is combined map-side and
never lands whole in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.functions.scalar import row_key, violation_message
from ordo.operators.joins import rows_maybe_sharing, split_join

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("row_key", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)
VIOLATION_COLUMNS = tuple(f.name for f in VIOLATION_SCHEMA.fields)


@dataclass(frozen=True)
class RowRule:
    """A rule judged on one row: ``ok`` builds the boolean column that holds when the row passes."""

    rule: str
    column_name: str
    ok: Callable[[], Column]
    message: Callable[[], Column]


def value_rule(rule: str, column: str, check: Callable[[Column], Column], describe: str, *, null_passes: bool = True) -> RowRule:
    """A domain rule on one column; by default a null value passes, as in SQL."""

    def ok() -> Column:
        c = F.col(column)
        result = check(c)
        return (c.isNull() | result) if null_passes else (c.isNotNull() & F.coalesce(result, F.lit(False)))

    def message() -> Column:
        return violation_message(f"{column} %s {describe}", F.col(column))

    # Column expressions are unresolved and reusable, so each is built once.
    return RowRule(rule, column, functools.cache(ok), functools.cache(message))


@functools.cache
def _fails(r: RowRule) -> Column:
    return ~F.coalesce(r.ok(), F.lit(False))


@functools.cache
def _hit(r: RowRule) -> Column:
    return F.when(_fails(r), F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"), r.message().alias("message")))


@functools.cache
def _any_fails(rules: tuple[RowRule, ...]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | _fails(r)
    return out


def any_rule_fails(rules: Sequence[RowRule]) -> Column:
    """True when the row breaks at least one rule: one boolean expression, compiled with the scan."""
    return _any_fails(tuple(rules))


def row_violations(df: DataFrame, table: str, key: Sequence[str], rules: Sequence[RowRule], schema: T.StructType | None = None) -> DataFrame:
    """All row rules of one table in a single scan, one output row per failing (row, rule).

    Rows are first filtered by one boolean of all rules, which stays inside
    whole-stage code generation; only failing rows are expanded into one row
    per broken rule.
    """
    if not rules:
        return empty_violations(df.sparkSession)
    hits = [_hit(r) for r in rules]
    return (
        df.where(any_rule_fails(rules))
        .select(row_key(key, schema or df.schema).alias("row_key"), F.explode(F.array(*hits)).alias("v"))
        .where(F.col("v").isNotNull())
        .select(
            F.col("v.rule").alias("rule"),
            F.lit(table).alias("table_name"),
            F.col("v.column_name").alias("column_name"),
            "row_key",
            F.col("v.message").alias("message"),
        )
    )


def failing_rules(rules: Sequence[RowRule]) -> Column:
    """Array of the names of the row rules a row breaks (empty when it passes all).

    Meant for rows already known to fail (see ``any_rule_fails``): building the
    array is not compiled with the scan.
    """
    if not rules:
        return F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.array(*[F.when(_fails(r), F.lit(r.rule)) for r in rules])))


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def _all_not_null(cols: Sequence[str]) -> Column:
    return _all_not_null_of(tuple(cols))


@functools.cache
def _all_not_null_of(cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def key_null_rule(key: Sequence[str]) -> RowRule:
    """A primary key with a null part."""

    def ok() -> Column:
        return _all_not_null(key)

    def message() -> Column:
        return F.lit("primary key (" + ",".join(key) + ") has a null part")

    return RowRule("pk_null", ",".join(key), functools.cache(ok), functools.cache(message))


#: So many equal violations are written out by one task at a time.
COPIES_AT_ONCE = 10_000


def repeated_key_violations(df: DataFrame, table: str, key: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Every row whose non-null key equals that of another row (rule ``pk_repeat``).

    A violation shows nothing of its row but the key, so the rows themselves
    are not looked up: keys are counted with a map-side combined aggregation,
    and each repeated one is listed as often as it was counted. Keys whose hash
    occurs once are left out before, so few keys are shuffled. Long lists are
    cut into pieces and dealt out first, so a key held by a third of the table
    is not listed by one task.
    """
    key = list(key)
    counted = rows_maybe_sharing(df.where(_all_not_null(key)).select(*key), key).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    types = schema or df.schema
    step = F.lit(COPIES_AT_ONCE).cast("bigint")
    pieces = counted.withColumn("_done", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_rows") - 1, step))).repartition(*key, "_done")
    return pieces.select(
        F.lit("pk_repeat").alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("column_name"),
        row_key(key, types).alias("row_key"),
        F.format_string("primary key shared by %d rows", F.col("n_rows")).alias("message"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(step, F.col("n_rows") - F.col("_done")))).alias("_copy"),
    ).drop("_copy")


def repeated_value_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose non-null value of ``cols`` is held by another row too; nulls never collide."""
    cols = list(cols)
    present = df.where(_all_not_null(cols))
    shared = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return split_join(present, shared, cols).drop("_n")


def unique_violations(df: DataFrame, table: str, column: str, key: Sequence[str], rule: str = "unique", schema: T.StructType | None = None) -> DataFrame:
    types = schema or df.schema
    return repeated_value_rows(df, [column]).select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        row_key(key, types).alias("row_key"),
        violation_message(f"{column} %s is not unique", F.col(column)).alias("message"),
    )


def unknown_references(child: DataFrame, cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """The distinct references (``_key``, an array) that are fully non-null and match no parent row (a null part passes).

    Equal references are combined before the shuffle, so a large table that
    refers to a small one sends little.
    """
    cols, parent_cols = list(cols), list(parent_cols)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).where(_all_not_null(cols))
    return child.select(*cols).where(_all_not_null(cols)).distinct().join(keys, on=cols, how="left_anti").select(F.array(*cols).alias("_key"))


def dangling_rows(child: DataFrame, cols: Sequence[str], unknown: DataFrame) -> DataFrame:
    """Child rows that hold one of the ``unknown_references``; written out before, few of these are broadcast."""
    return child.where(_all_not_null(cols)).withColumn("_key", F.array(*cols)).join(unknown, "_key", "left_semi").drop("_key")


def foreign_key_violations(
    child: DataFrame, table: str, cols: Sequence[str], unknown: DataFrame, parent_table: str, key: Sequence[str], schema: T.StructType | None = None,
) -> DataFrame:
    types = schema or child.schema
    shown = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])
    return dangling_rows(child, cols, unknown).select(
        F.lit("foreign_key").alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(cols)).alias("column_name"),
        row_key(key, types).alias("row_key"),
        F.format_string(f"({','.join(cols)}) = (%s) matches no {parent_table} row", shown).alias("message"),
    )


def as_violations(df: DataFrame, rule: str, table: str, column_name: str, key: Sequence[str], message: Column, schema: T.StructType | None = None) -> DataFrame:
    """Shape any set of failing rows as violation rows."""
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        row_key(key, schema or df.schema).alias("row_key"),
        message.alias("message"),
    )


def union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with the same columns, combined pairwise so the plan is a balanced tree.

    A left-deep chain of unions is re-checked in full at every step; pairing
    keeps the analysis work near linear in the number of frames.
    """
    level = list(frames)
    while len(level) > 1:
        level = [level[i].union(level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union violation frames."""
    return union_frames([f.select(*VIOLATION_COLUMNS) for f in frames])
