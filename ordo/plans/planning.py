"""Planning with the timetable: the weekly calendar, room supply, next year's lessons, and courses never held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.operators import setops
from ordo.operators.joins import split_join
from ordo.plans.changes import Change, Tables, publish_change
from ordo.session import checkpoint_root
from ordo.sources.tables import checkpoint_table, load_tables

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
#: A year of whole weeks, so that a lesson keeps its weekday.
YEAR_DAYS = 364


def arrange_weeks(lesson: DataFrame) -> DataFrame:
    """One row per degree, week and slot, with a sorted list of lessons for each weekday.

    Lessons with an unknown slot are left out, and repeated ones appear once.
    A list holds what one degree does in one slot of one day, so it stays
    short however many lessons there are in all.
    """
    place = F.struct("course", "room", "building")
    days = [F.sort_array(F.collect_set(F.when(F.weekday("day") == i, place))).alias(d) for i, d in enumerate(WEEKDAYS)]
    return (
        lesson.where(formats.is_slot("slot"))
        .groupBy("degree", F.trunc("day", "week").alias("week_start"), F.lower("slot").alias("slot")).agg(*days)
    )


def count_room_supply(degree: DataFrame, building: DataFrame, room: DataFrame, lesson: DataFrame) -> DataFrame:
    """For every degree: its rooms, the most lessons it holds at once, and in how many slots they exceed the rooms.

    Lessons are counted per degree, day and slot before anything is joined,
    so a degree with many lessons weighs no more than its number of slots.
    """
    owned = room.select(F.col("name").alias("room"), F.col("building")).join(
        building.where("degree is not null").select(F.col("name").alias("building"), "degree"), "building"
    )
    rooms = setops.distinct_count(owned, ["degree"], ["room", "building"], "n_rooms")
    held = lesson.where(formats.passes(formats.is_slot("slot"))).select("course", "degree", "day", F.lower("slot").alias("slot"))
    at_once = setops.distinct_count(held, ["degree", "day", "slot"], ["course"], "n").join(rooms, "degree", "left")
    load = at_once.groupBy("degree").agg(F.max("n").alias("peak_lessons"), F.count_if(F.col("n") > F.coalesce("n_rooms", F.lit(0))).alias("n_short"))
    found = degree.select(F.col("name").alias("degree")).join(rooms, "degree", "left").join(load, "degree", "left")
    return found.select("degree", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rooms", "peak_lessons", "n_short")))


def _taken(existing: DataFrame, copies: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` that copies have but may not: an existing row has them too, or another copy.

    Only lessons on a day that has copies can be in the way, so the others are
    left out before anything is shuffled; a timetable has few different days.
    """
    near = existing.join(F.broadcast(copies.select("day").distinct()), "day", "left_semi")
    claims = near.select(*cols, F.lit(0).alias("_copy")).union(copies.select(*cols, F.lit(1)))
    counted = claims.groupBy(*cols).agg(F.count("*").alias("_n"), F.max("_copy").alias("_copy"))
    return checkpoint_table(counted.where("_n > 1 and _copy = 1").select(*cols, F.lit(True).alias("_taken")))


def copy_lessons_forward(t: Tables, days: int = YEAR_DAYS) -> Change:
    """Copy every distinct lesson ``days`` ahead; refuse copies that break a rule, with the first rule broken.

    The rules in order: known slot, existing course, existing room, a building
    of the lesson's degree, a key of its own, a room that is free. Each is
    judged on all copies that passed the earlier ones at once, so copies that
    collide are all refused.
    """
    lesson = t["lesson"]
    checkpoint_root(lesson.sparkSession)
    columns = lesson.columns
    known = lambda df, flag, *names: df.select(*(F.col(a).alias(b) for a, b in names)).distinct().withColumn(flag, F.lit(True))
    copies = lesson.distinct().withColumn("day", F.date_add("day", days))
    copies = split_join(copies, known(t["course"], "_course", ("name", "course"), ("degree", "degree")), ["course", "degree"], "left")
    copies = split_join(copies, known(t["room"], "_room", ("name", "room"), ("building", "building")), ["room", "building"], "left")
    owners = t["building"].groupBy(F.col("name").alias("building")).agg(
        F.collect_set("degree").alias("_owners"), F.max(F.col("degree").isNull()).alias("_free")
    )
    copies = split_join(copies, owners, ["building"], "left")
    outside = F.col("_free") | F.exists("_owners", lambda d: d != F.col("degree"))
    reason = (
        F.when(~formats.passes(formats.is_slot("slot")), "slot").when(F.col("_course").isNull(), "course")
        .when(F.col("_room").isNull(), "room").when(outside, "building")
    )
    judged = checkpoint_table(copies.select(*columns, reason.alias("reason")))

    key = ["course", "degree", "day", "slot"]
    judged = split_join(judged, _taken(lesson, judged.where("reason is null"), key), key, "left")
    judged = checkpoint_table(judged.select(*columns, F.coalesce("reason", F.when(F.col("_taken"), "key")).alias("reason")))

    place = ["room", "building", "day", "_slot"]
    folded = lambda df: df.withColumn("_slot", F.lower("slot"))
    judged = split_join(folded(judged), _taken(folded(lesson), folded(judged.where("reason is null")), place), place, "left")
    judged = checkpoint_table(judged.select(*columns, F.coalesce("reason", F.when(F.col("_taken"), "booked")).alias("reason")))
    return Change({"lesson": lesson.union(judged.where("reason is null").select(*columns))}, judged.where("reason is not null"))


def find_courses_never_held(course: DataFrame, lesson: DataFrame) -> DataFrame:
    """Courses (name, degree) without any lesson."""
    return setops.except_distinct(course.select(F.col("name").alias("course"), "degree"), lesson.select("course", "degree"))


# ---------------------------------------------------------------- jobs over (spark, root)

def weekly_calendar(spark: SparkSession, root: str) -> DataFrame:
    calendar = arrange_weeks(load_tables(spark, root, ("lesson",))["lesson"])
    return publish_change(spark, "weekly_calendar", Change({}, calendar))


def degree_room_supply(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("degree", "building", "room", "lesson"))
    return count_room_supply(t["degree"], t["building"], t["room"], t["lesson"])


def roll_timetable_forward(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("lesson", "course", "room", "building"))
    return publish_change(spark, "roll_timetable_forward", copy_lessons_forward(t))


def courses_never_held(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("course", "lesson"))
    return find_courses_never_held(t["course"], t["lesson"])
