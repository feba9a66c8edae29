"""Integrity audits of the timetable: value formats, keys, references and cross-table rules.

Core functions take a mapping of table name to DataFrame and return violation
rows (or a result of their own); the jobs named like the checks take
``(spark, root)`` and read the tables under ``root``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.functions.scalar import violation_message
from ordo.operators import checks
from ordo.operators.joins import rows_maybe_sharing, split_join
from ordo.operators.checks import as_violations, union_all
from ordo.plans import catalog
from ordo.session import new_run_dir
from ordo.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TIMETABLE, UNIQUE
from ordo.sources.tables import checkpoint_table, load_tables, write_table

Tables = Mapping[str, DataFrame]


# ---------------------------------------------------------------- row rules

def value_violations(tables: Tables, families: Sequence[str]) -> DataFrame:
    """Violations of the given row-rule families; one scan per table for all of them."""
    frames = []
    for t in catalog.tables_of(families):
        if t in tables:
            frames.append(checks.row_violations(tables[t], t, PRIMARY_KEYS[t], catalog.rules_for(t, families), SCHEMAS[t]))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return checks.empty_violations(spark)
    return union_all(frames)


# ---------------------------------------------------------------- keys and uniqueness

def key_violations(tables: Tables) -> DataFrame:
    """Null key parts (``pk_null``) and keys shared by several rows (``pk_repeat``)."""
    frames = [value_violations(tables, ["pk_null"])]
    for t in TIMETABLE:
        if t in tables:
            frames.append(checks.repeated_key_violations(tables[t], t, PRIMARY_KEYS[t], SCHEMAS[t]))
    return union_all(frames)


def unique_value_violations(tables: Tables) -> DataFrame:
    frames = []
    for t, cols in UNIQUE.items():
        for c in cols:
            frames.append(checks.unique_violations(tables[t], t, c, PRIMARY_KEYS[t], schema=SCHEMAS[t]))
    return union_all(frames)


def reference_violations(tables: Tables) -> DataFrame:
    """Rows whose reference matches nothing. The values that match nothing are found and written first, for all references at once."""
    unknown = checkpoint_table(checks.union_frames([
        checks.unknown_references(tables[child], cols, tables[parent], pcols).select(F.lit(i).alias("_ref"), "_key")
        for i, (child, cols, parent, pcols, _) in enumerate(FOREIGN_KEYS)
    ]))
    frames = [
        checks.foreign_key_violations(tables[child], child, cols, unknown.where(F.col("_ref") == i), parent, PRIMARY_KEYS[child], SCHEMAS[child])
        for i, (child, cols, parent, _, _) in enumerate(FOREIGN_KEYS)
    ]
    return union_all(frames)


# ---------------------------------------------------------------- bookings

def with_slot_key(lesson: DataFrame) -> DataFrame:
    return lesson.withColumn("slot_key", F.lower("slot"))


def find_double_bookings(lesson: DataFrame) -> DataFrame:
    """Rooms holding two or more lessons on one day and slot, slot case folded.

    One aggregation, combined map-side, so a crowded room never gathers its
    rows into one task.
    """
    return (
        with_slot_key(lesson)
        .groupBy("room", "building", "day", "slot_key")
        .agg(F.count(F.lit(1)).alias("n_lessons"))
        .where(F.col("n_lessons") >= 2)
        .select("room", "building", "day", F.col("slot_key").alias("slot"), "n_lessons")
    )


def double_booking_violations(lesson: DataFrame) -> DataFrame:
    """Every lesson of a double booking. Lessons that share their place with no other are left out before any are grouped and joined."""
    place = ["room", "building", "day", "slot_key"]
    shared = checkpoint_table(rows_maybe_sharing(with_slot_key(lesson), place))
    rows = split_join(shared, find_double_bookings(shared).withColumnRenamed("slot", "slot_key"), place)
    msg = violation_message("room %s of %s is booked twice on %s, slot %s", "room", "building", "day", "slot_key")
    return as_violations(rows, "double_booking", "lesson", "room,building,day,slot", PRIMARY_KEYS["lesson"], msg, SCHEMAS["lesson"])


# ---------------------------------------------------------------- cross-table rules

def find_lessons_outside_degree_buildings(lesson: DataFrame, building: DataFrame) -> DataFrame:
    """Lessons in an existing building whose degree is null or another degree."""
    b = building.select(F.col("name").alias("b_name"), F.col("degree").alias("b_degree"))
    cond = (F.col("building") == F.col("b_name")) & (F.col("b_degree").isNull() | (F.col("b_degree") != F.col("degree")))
    return lesson.join(b, cond, "left_semi")


def lessons_outside_degree_buildings_violations(lesson: DataFrame, building: DataFrame) -> DataFrame:
    rows = find_lessons_outside_degree_buildings(lesson, building)
    msg = violation_message("lesson of degree %s is held in building %s of another degree or none", "degree", "building")
    return as_violations(rows, "lesson_building_degree", "lesson", "degree,building", PRIMARY_KEYS["lesson"], msg, SCHEMAS["lesson"])


def find_student_teacher_overlap(student: DataFrame, teacher: DataFrame) -> DataFrame:
    """Student/teacher pairs that are one person by tax code or by email.

    Two equi-joins, one per key, combined; never one join on ``a OR b``.
    """
    s = student.select(F.col("tax_code").alias("student_tax_code"), F.col("email").alias("s_email"))
    t = teacher.select(F.col("tax_code").alias("teacher_tax_code"), F.col("email").alias("t_email"))
    by_code = (
        s.select("student_tax_code").distinct()
        .join(t.select("teacher_tax_code").distinct(), F.col("student_tax_code") == F.col("teacher_tax_code"))
        .withColumn("email_hit", F.lit(False))
    )
    by_email = (
        s.where(F.col("s_email").isNotNull()).distinct()
        .join(t.where(F.col("t_email").isNotNull()).distinct(), F.col("s_email") == F.col("t_email"))
        .select("student_tax_code", "teacher_tax_code", F.lit(True).alias("email_hit"))
    )
    return (
        by_code.unionByName(by_email)
        .groupBy("student_tax_code", "teacher_tax_code")
        .agg(F.max("email_hit").alias("email_match"))
        .select(
            "student_tax_code",
            "teacher_tax_code",
            F.coalesce(F.col("student_tax_code") == F.col("teacher_tax_code"), F.lit(False)).alias("tax_code_match"),
            "email_match",
        )
    )


def find_students_without_enrolment(student: DataFrame, enrolment: DataFrame) -> DataFrame:
    enrolled = enrolment.select(F.col("student").alias("tax_code"))
    return student.select("tax_code").distinct().join(enrolled, "tax_code", "left_anti")


def find_missing_required_children(degree: DataFrame, course: DataFrame, building: DataFrame, room: DataFrame) -> DataFrame:
    def lacking(parent: DataFrame, child: DataFrame, child_col: str, rule: str, table: str) -> DataFrame:
        keys = child.select(F.col(child_col).alias("name"))
        return parent.select("name").join(keys, "name", "left_anti").select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "name")

    return (
        lacking(degree, course, "degree", "degree_without_course", "degree")
        .unionByName(lacking(degree, building, "degree", "degree_without_building", "degree"))
        .unionByName(lacking(building, room, "building", "building_without_room", "building"))
    )


def find_heads_not_teaching(degree: DataFrame, course: DataFrame) -> DataFrame:
    taught = course.select(F.col("degree").alias("name"), F.col("teacher").alias("head"))
    return degree.where(F.col("head").isNotNull()).select("name", "head").join(taught, ["name", "head"], "left_anti")


def derived_enrolment_counts(enrolment: DataFrame) -> DataFrame:
    """Distinct students per degree value of enrolment.

    Spark plans the distinct count as two aggregations (by degree and student,
    then by degree), so a degree holding a large share of enrolments is
    combined in parallel rather than in one task.
    """
    return enrolment.groupBy("degree").agg(F.count_distinct("student").alias("n_enrolled"))


def find_stale_enrolment_counts(degree: DataFrame, enrolment: DataFrame) -> DataFrame:
    derived = derived_enrolment_counts(enrolment).select(F.col("degree").alias("name"), F.col("n_enrolled").alias("derived"))
    return (
        degree.select("name", F.col("n_enrolled").alias("stored"))
        .join(derived, "name", "left")
        .select("name", "stored", F.coalesce("derived", F.lit(0)).cast("bigint").alias("derived"))
        .where(F.col("stored").isNull() | (F.col("stored") != F.col("derived")))
    )


# ---------------------------------------------------------------- the full audit

#: Rules that look at one row at a time.
ROW_FAMILIES = ("not_null", "tax_code", "email", "phone", "min_values", "address", "slot", "person_name", "max_length", "pk_null")


def audit(tables: Tables) -> DataFrame:
    """Every integrity rule of the timetable as one violation table (repeats stay)."""
    return union_all([value_violations(tables, ROW_FAMILIES), relation_violations(tables)])


def relation_violations(tables: Tables) -> DataFrame:
    """The rules that compare rows with each other or with other tables."""
    frames = []
    for t in TIMETABLE:
        frames.append(checks.repeated_key_violations(tables[t], t, PRIMARY_KEYS[t], SCHEMAS[t]))
    frames.append(unique_value_violations(tables))
    frames.append(reference_violations(tables))
    frames.append(lessons_outside_degree_buildings_violations(tables["lesson"], tables["building"]))
    frames.append(double_booking_violations(tables["lesson"]))

    overlap = find_student_teacher_overlap(tables["student"], tables["teacher"])
    frames.append(
        as_violations(
            overlap.withColumnRenamed("student_tax_code", "tax_code"), "student_is_teacher", "student", "tax_code,email",
            ["tax_code"], violation_message("student %s is also teacher %s", "tax_code", "teacher_tax_code"),
        )
    )
    frames.append(
        as_violations(
            find_students_without_enrolment(tables["student"], tables["enrolment"]), "no_enrolment", "student", "tax_code",
            ["tax_code"], violation_message("student %s has no enrolment", "tax_code"),
        )
    )
    missing = find_missing_required_children(tables["degree"], tables["course"], tables["building"], tables["room"])
    frames.append(
        missing.select(
            "rule", "table_name", F.lit("name").alias("column_name"), F.coalesce("name", F.lit("")).alias("row_key"),
            violation_message("%s %s lacks required children", "table_name", "name").alias("message"),
        )
    )
    frames.append(
        as_violations(
            find_heads_not_teaching(tables["degree"], tables["course"]), "head_not_teaching", "degree", "head", ["name"],
            violation_message("head %s teaches no course of %s", "head", "name"),
        )
    )
    frames.append(
        as_violations(
            find_stale_enrolment_counts(tables["degree"], tables["enrolment"]), "stale_count", "degree", "n_enrolled", ["name"],
            violation_message("stored count %s differs from derived %s", "stored", "derived"),
        )
    )
    return union_all(frames)


# ---------------------------------------------------------------- jobs over (spark, root)

def _load(spark: SparkSession, root: str, names=TIMETABLE) -> dict[str, DataFrame]:
    return load_tables(spark, root, names)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in required columns."""
    return value_violations(_load(spark, root), ["not_null"])


def check_tax_codes(spark: SparkSession, root: str) -> DataFrame:
    """Tax codes breaking the 16-character format (teacher, student, heads, enrolments, course teachers)."""
    return value_violations(_load(spark, root, ("teacher", "student", "degree", "enrolment", "course")), ["tax_code"])


def check_emails(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("teacher", "student")), ["email"])


def check_phones(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("teacher", "building")), ["phone"])


def check_min_values(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("student", "room", "degree")), ["min_values"])


def check_addresses(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("building",)), ["address"])


def check_slots(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("lesson",)), ["slot"])


def check_person_names(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("teacher", "student")), ["person_name"])


def check_name_lengths(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(_load(spark, root, ("degree", "course", "building", "room", "enrolment", "lesson")), ["max_length"])


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(_load(spark, root))


def check_unique_values(spark: SparkSession, root: str) -> DataFrame:
    return unique_value_violations(_load(spark, root, ("teacher", "student", "building")))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return reference_violations(_load(spark, root))


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return find_double_bookings(_load(spark, root, ("lesson",))["lesson"])


def lessons_outside_degree_buildings(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("lesson", "building"))
    return lessons_outside_degree_buildings_violations(t["lesson"], t["building"])


def student_teacher_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("student", "teacher"))
    return find_student_teacher_overlap(t["student"], t["teacher"])


def students_without_enrolment(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("student", "enrolment"))
    return find_students_without_enrolment(t["student"], t["enrolment"])


def missing_required_children(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "course", "building", "room"))
    return find_missing_required_children(t["degree"], t["course"], t["building"], t["room"])


def heads_not_teaching(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "course"))
    return find_heads_not_teaching(t["degree"], t["course"])


def stale_enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _load(spark, root, ("degree", "enrolment"))
    return find_stale_enrolment_counts(t["degree"], t["enrolment"])


def audit_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Run the full audit, write the violation table to a new run folder and return it as written."""
    path = write_table(audit(_load(spark, root)), new_run_dir(spark, "audit_timetable") + "/violations")
    return spark.read.parquet(path)
