"""An exam session: a day for every degree and a seat for every student."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.operators.joins import split_join
from ordo.operators.sequences import running_sum
from ordo.plans.changes import Change, publish_change
from ordo.session import checkpoint_root
from ordo.sources.tables import load_tables

#: So many groups get their days at a time, in one task.
BLOCK = 1000


def assign_days(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """``group, day``: days from 1 so that no member has two groups on one day, used sparingly.

    ``members`` has distinct (group, member) rows. Groups with a common member
    are neighbours; members of the same groups count once, so the neighbours
    found grow with the groups, not with the members. Blocks of groups follow
    each other in an order by hash, and each group takes the first day that no
    earlier neighbour has. So for every day before its own it has a neighbour
    there. A task sees one block and the days its earlier neighbours have taken.
    """
    checkpoint_root(members.sparkSession)
    groups = members.select(F.col(group).alias("a")).distinct()
    blocks = max(1, math.ceil(groups.count() / block))
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    together = members.groupBy(member).agg(F.sort_array(F.collect_list(group)).alias("g")).where(F.size("g") > 1).select("g").distinct()
    pairs = together.select(F.explode("g").alias("a"), "g").select("a", F.explode("g").alias("b")).where("a <> b").distinct()
    pairs = pairs.select("a", "b", part("a").alias("block"), part("b").alias("other")).checkpoint()
    groups = groups.withColumn("block", part("a")).checkpoint()

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        days: dict = {}
        taken = {a: set(t) for a, t in zip(rows["a"], rows["taken"])}
        beside = {a: list(n) for a, n in zip(rows["a"], rows["beside"])}
        for a in sorted(taken, key=lambda a: (-len(beside[a]) - len(taken[a]), a)):
            used = taken[a] | {days[b] for b in beside[a] if b in days}
            days[a] = next(d for d in range(1, len(used) + 2) if d not in used)
        return pd.DataFrame({group: list(days), "day": list(days.values())})

    kind = members.schema[group].dataType.simpleString()
    done = None
    for i in range(blocks):
        here = groups.where(F.col("block") == i).select("a")
        near = pairs.where(F.col("block") == i)
        beside = near.where(F.col("other") == i).groupBy("a").agg(F.collect_list("b").alias("beside"))
        rows = here.join(beside, "a", "left")
        if done is None:
            rows = rows.withColumn("taken", F.array().cast("array<int>"))
        else:
            taken = near.where(F.col("other") < i).join(done.select(F.col(group).alias("b"), "day"), "b").groupBy("a").agg(F.collect_set("day").alias("taken"))
            rows = rows.join(taken, "a", "left")
        rows = rows.select("a", F.coalesce("taken", F.array().cast("array<int>")).alias("taken"), F.coalesce("beside", F.array().cast(f"array<{kind}>")).alias("beside"), F.lit(i).alias("block"))
        chosen = rows.groupBy("block").applyInPandas(choose, f"{group} {kind}, day int")
        done = (chosen if done is None else done.union(chosen)).checkpoint()
    return done


def plan_exams(enrolment: DataFrame, degree: DataFrame, building: DataFrame, room: DataFrame) -> DataFrame:
    """One exam day per degree, and a room and seat of the degree for each of its students while there are any.

    Students and seats of a degree are both numbered from 1, with running
    totals that spread a large degree over many tasks, and meet by number. No
    more seats are listed than there are students.
    """
    pupils = enrolment.select("student", "degree").distinct().join(degree.select(F.col("name").alias("degree")).distinct(), "degree", "left_semi")
    ranked = running_sum(pupils.withColumn("_one", F.lit(1)), "degree", ["student"], "_one", "_rank").drop("_one").checkpoint()
    needed = ranked.groupBy("degree").agg(F.max("_rank").alias("_needed"))

    owned = building.where("degree is not null").select(F.col("name").alias("building"), "degree").distinct()
    rooms = room.where("seats > 0").groupBy(F.col("name").alias("room"), "building").agg(F.min("seats").alias("seats")).join(owned, "building")
    upto = running_sum(rooms, "degree", ["building", "room"], "seats", "_upto").join(needed, "degree")
    first = F.col("_upto") - F.col("seats") + 1
    seats = upto.where(first <= F.col("_needed")).select(
        "degree", "room", "building", first.alias("_first"), F.explode(F.sequence(first, F.least("_upto", "_needed"))).alias("_rank")
    ).select("degree", "_rank", "room", "building", (F.col("_rank") - F.col("_first") + 1).cast("int").alias("seat"))

    seated = split_join(ranked, seats, ["degree", "_rank"], "left")
    days = assign_days(pupils, "degree", "student")
    return split_join(seated, days, ["degree"]).select("student", "degree", F.col("day").alias("exam_day"), "room", "building", "seat")


# ---------------------------------------------------------------- jobs over (spark, root)

def exam_days(spark: SparkSession, root: str) -> DataFrame:
    """Plan the exams of all degrees, and publish the plan."""
    t = load_tables(spark, root, ("enrolment", "degree", "building", "room"))
    return publish_change(spark, "exam_days", Change({}, plan_exams(t["enrolment"], t["degree"], t["building"], t["room"])))
