"""Repairs of a whole timetable: keep only rows that satisfy every declared rule, and find free rooms for lessons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.operators.checks import any_rule_fails, union_frames
from ordo.operators.joins import split_join
from ordo.plans import catalog
from ordo.plans.changes import Change, Tables, publish_change
from ordo.session import checkpoint_root
from ordo.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TIMETABLE, UNIQUE
from ordo.sources.tables import checkpoint_table, checkpoint_tables, load_tables

REASONS = ("bad_values", "collisions", "unsupported")


def _mark(rows: DataFrame, keys: DataFrame, cols: Sequence[str], reason: str, *, matching: bool = True) -> DataFrame:
    """Give ``reason`` to rows that have none yet and match ``keys`` on ``cols`` (or don't match); nulls are let pass."""
    cols = list(cols)
    joined = split_join(rows, keys.select(*cols).distinct().withColumn("_hit", F.lit(True)), cols, "left")
    hit = F.col("_hit").isNotNull() if matching else F.col("_hit").isNull()
    for c in cols:
        hit = hit & F.col(c).isNotNull()
    return joined.withColumn("_reason", F.coalesce("_reason", F.when(hit, reason))).drop("_hit")


def _sound(rows: DataFrame) -> DataFrame:
    return rows.where("_reason is null")


def _mark_collisions(judged: Tables) -> dict[str, DataFrame]:
    """Mark sound rows that share a key or unique value, lessons that share a place, and students who are teachers.

    The shared values are written first: they are few as a rule, and tables
    are then joined with them without being shuffled.
    """
    rows = {name: df.withColumn("_slot", F.lower("slot")) if name == "lesson" else df for name, df in judged.items()}
    alone = {name: [PRIMARY_KEYS[name], *((c,) for c in UNIQUE.get(name, ()))] for name in TIMETABLE}
    alone["lesson"].append(("room", "building", "day", "_slot"))
    shared = checkpoint_tables({
        (name, tuple(cols)): _sound(rows[name]).groupBy(*cols).count().where("count > 1") for name in TIMETABLE for cols in alone[name]
    })
    for (name, cols), keys in shared.items():
        rows[name] = _mark(rows[name], keys, cols, "collisions")
    for c in ("tax_code", "email"):
        rows["student"] = _mark(rows["student"], _sound(judged["teacher"]), (c,), "collisions")
    return {name: df.drop("_slot") for name, df in rows.items()}


def _mark_unsupported(judged: Tables) -> dict[str, DataFrame]:
    """Mark sound rows that refer to no kept row, and students without a kept enrolment.

    One pass is enough: parents are settled before their children, and an
    enrolment that is kept keeps its student too.
    """
    out = dict(judged)
    for name in ("degree", "enrolment", "student", "course", "building", "room", "lesson"):
        rows = out[name]
        for child, cols, parent, parent_cols, _ in FOREIGN_KEYS:
            if child == name:
                kept = _sound(out[parent]).select(*(F.col(p).alias(c) for p, c in zip(parent_cols, cols)))
                rows = _mark(rows, kept, cols, "unsupported", matching=False)
        if name == "student":
            enrolled = _sound(out["enrolment"]).select(F.col("student").alias("tax_code"))
            rows = _mark(rows, enrolled, ("tax_code",), "unsupported", matching=False)
        out[name] = checkpoint_table(rows)
    return out


def keep_consistent_rows(t: Tables) -> Change:
    """The tables that a database enforcing all declared rules would hold, and how many rows each rule costs.

    Every row counts under the first that applies: a further copy of an
    identical row (repeats), a broken row rule (bad_values), a key, unique
    value or place shared with another row (collisions: all such rows go),
    a missing parent or, for students, no enrolment (unsupported). Each test
    sees only rows that passed the earlier ones. Stored enrolment counts are
    set from the kept enrolments. ``refused_<table>`` lists each refused row
    with its reason and how many rows it stands for.
    """
    checkpoint_root(t["lesson"].sparkSession)
    judged = {}
    for name in TIMETABLE:
        bad = any_rule_fails(catalog.rules_for(name, catalog.QUARANTINE_FAMILIES))
        rows = t[name].groupBy(*t[name].columns).agg(F.count("*").alias("_rows"))
        judged[name] = rows.withColumn("_reason", F.when(bad, "bad_values"))
    judged = _mark_unsupported(checkpoint_tables(_mark_collisions(checkpoint_tables(judged))))

    tables = {name: _sound(judged[name]).select(*t[name].columns) for name in TIMETABLE}
    enrolled = tables["enrolment"].groupBy(F.col("degree").alias("name")).agg(F.count("*").alias("_n"))
    counted = split_join(tables["degree"], enrolled, ["name"], "left").withColumn("n_enrolled", F.coalesce("_n", F.lit(0)).cast("int"))
    tables["degree"] = counted.select(*t["degree"].columns)

    refused, counts = {}, []
    for name, rows in judged.items():
        columns = t[name].columns
        copies = rows.where("_rows > 1").select(*columns, F.lit("repeats").alias("reason"), (F.col("_rows") - 1).alias("n_rows"))
        refused[f"refused_{name}"] = copies.union(rows.where("_reason is not null").select(*columns, "_reason", F.lit(1).cast("bigint")))
        counts.append(rows.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_in"), F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("repeats"),
            *(F.count_if(F.col("_reason") == r).alias(r) for r in REASONS), F.count_if(F.col("_reason").isNull()).alias("rows_kept"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return Change(tables, union_frames(counts), refused)


def find_free_rooms(t: Tables) -> Change:
    """Move lessons that cannot stay in their planned room to free rooms of their degree.

    A lesson can stay if its room exists in a building of its degree and no
    lesson with an earlier course name is due there at that time. The others
    of one degree, day and slot are numbered, as are the degree's rooms that
    are free then, and equal numbers meet: no room is given twice, and lessons
    go without only when every room is taken. Copies of a lesson move together;
    lessons with an unknown slot keep their place.
    """
    lesson = t["lesson"].withColumn("_slot", F.lower("slot"))
    checkpoint_root(lesson.sparkSession)
    when, place = ["degree", "day", "slot"], ["room", "building"]
    owners = t["building"].where("degree is not null").select(F.col("name").alias("building"), "degree")
    owned = t["room"].select(F.col("name").alias("room"), "building").join(owners, "building").distinct()

    held = lesson.where(formats.is_slot("slot")).select("course", "degree", "day", F.col("_slot").alias("slot"), *place).distinct()
    held = checkpoint_table(split_join(held, owned.withColumn("_fits", F.lit(True)), ["degree", *place], "left"))
    # Only where courses compete does it matter which is first. Written first, these places are joined without a shuffle if they are few.
    first = held.where("_fits").groupBy(*place, "day", "slot").agg(F.min("course").alias("_first"), F.max("course").alias("_last"))
    first = checkpoint_table(first.where("_first <> _last").drop("_last"))
    stays = F.col("_fits") & F.col("course").isNotNull() & F.col("day").isNotNull() & (F.col("course") == F.coalesce("_first", "course"))
    held = split_join(held, first, [*place, "day", "slot"], "left")
    held = checkpoint_table(held.select("course", *when, *place, F.coalesce(stays, F.lit(False)).alias("_stays")))

    leaving = held.where("not _stays").withColumn("_i", F.row_number().over(Window.partitionBy(*when).orderBy("course", *place)))
    free = leaving.select(*when).distinct().join(owned, "degree").join(held.where("_stays"), [*when, *place], "left_anti")
    free = free.select(
        *when, F.row_number().over(Window.partitionBy(*when).orderBy("building", "room")).alias("_i"),
        F.col("room").alias("new_room"), F.col("building").alias("new_building"),
    )
    moves = checkpoint_table(leaving.join(free, [*when, "_i"], "left").select(
        "course", *when, *place, F.col("new_room").isNotNull().alias("moved"), "new_room", "new_building"
    ))

    to = moves.where("moved").drop("moved").withColumnRenamed("slot", "_slot")
    settled = split_join(lesson, to, ["course", "degree", "day", "_slot", *place], "left")
    settled = settled.withColumns({"room": F.coalesce("new_room", "room"), "building": F.coalesce("new_building", "building")})
    return Change({"lesson": settled.select(*t["lesson"].columns)}, moves)


# ---------------------------------------------------------------- jobs over (spark, root)

def consistent_timetable(spark: SparkSession, root: str) -> DataFrame:
    return publish_change(spark, "consistent_timetable", keep_consistent_rows(load_tables(spark, root, TIMETABLE)))


def resolve_room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return publish_change(spark, "resolve_room_conflicts", find_free_rooms(load_tables(spark, root, ("lesson", "room", "building"))))
