"""Analytical queries over the timetable: profiles, counts, set queries and per-row derivations.

Core functions take DataFrames; the jobs named like the queries take
``(spark, root)``. Parameters that the timetable's standard reports fix (the head's
name, the divisor course) are keyword arguments with those values as default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.functions.scalar import address_parts, matches_ci, parse_day, slot_interval
from ordo.operators import setops, similarity
from ordo.operators.joins import split_join
from ordo.plans.audits import derived_enrolment_counts
from ordo.session import checkpoint_root
from ordo.sources.tables import checkpoint_table, load_tables

ROOM = ("room", "building")
COURSE = ("course", "degree")

# Default parameters of the head, teacher and divisor reports: a person matched by first and last name,
# and the divisor course matched by course and degree text.
HEAD_FIRST_NAME = "ottavia"
HEAD_LAST_NAME = "brancaleoni"
DIVISOR_COURSE = r"\(classe 00-0\)"
DIVISOR_DEGREE = "formazione primaria"


# ---------------------------------------------------------------- counts

def profile_degrees(degree: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Every degree with its stored count and the count derived from enrolment."""
    derived = derived_enrolment_counts(enrolment).select(F.col("degree").alias("name"), F.col("n_enrolled").alias("_derived"))
    return (
        degree.select("name", "head", F.col("n_enrolled").alias("stored_count"))
        .join(derived, "name", "left")
        .select("name", "head", "stored_count", F.coalesce("_derived", F.lit(0)).cast("bigint").alias("n_enrolled"))
    )


def count_course_students(course: DataFrame, enrolment: DataFrame) -> DataFrame:
    """A course's student count is inherited from its degree's distinct enrolled students."""
    derived = derived_enrolment_counts(enrolment).select("degree", F.col("n_enrolled").alias("_n"))
    return (
        split_join(course.select(F.col("name").alias("course"), "degree").distinct(), derived, ["degree"], "left")
        .select("course", "degree", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_students"))
    )


def count_building_rooms(building: DataFrame, room: DataFrame) -> DataFrame:
    """Distinct room names per building row, buildings without rooms kept with 0."""
    return setops.child_count(
        building.select(F.col("name").alias("building")), ["building"], room, ["building"], ["name"], "n_rooms"
    )


def count_teacher_reach(teacher: DataFrame, course: DataFrame, enrolment: DataFrame, student: DataFrame) -> DataFrame:
    """For each teacher, the distinct existing students enrolled in a degree where the teacher has a course.

    Joining teachers to students through degrees would emit every
    (teacher, student) pair of a degree, quadratic in a large degree. Instead
    the student counts of a teacher's degrees are added up, and students
    counted more than once are subtracted: one who is in m of the teacher's
    degrees was counted m - 1 times too often. Those are found by pairs of
    degrees that a teacher and a student share, and students with the same
    degrees are taken together.
    """
    known = student.select(F.col("tax_code").alias("student")).where(F.col("student").isNotNull()).distinct()
    pairs = enrolment.select("student", "degree").where(F.col("degree").isNotNull()).join(known, "student", "left_semi").distinct()
    sizes = pairs.groupBy("degree").agg(F.count(F.lit(1)).alias("n"))
    teaches = course.select(F.col("teacher").alias("tax_code"), "degree").where(F.col("tax_code").isNotNull()).distinct()
    counted = teaches.join(sizes, "degree").select("tax_code", "n")

    def two_of(sets: DataFrame, *keep: str) -> DataFrame:
        many = sets.where(F.size("degrees") > 1).select(*keep, "degrees", F.posexplode("degrees").alias("i", "first"))
        return many.select(*keep, "first", F.explode(F.expr("slice(degrees, i + 2, size(degrees))")).alias("second"))

    held = pairs.groupBy("student").agg(F.sort_array(F.collect_list("degree")).alias("degrees"))
    held = held.where(F.size("degrees") > 1).groupBy("degrees").agg(F.count(F.lit(1)).alias("students")).withColumn("together", F.col("degrees"))
    taught = teaches.groupBy("tax_code").agg(F.sort_array(F.collect_list("degree")).alias("degrees"))
    twice = (
        two_of(taught, "tax_code").join(two_of(held, "together", "students"), ["first", "second"])
        .groupBy("tax_code", "together", "students")
        .agg((F.count_distinct("first") * F.lit(-1)).alias("extra"))  # all shared degrees but the last come first in a pair
        .select("tax_code", (F.col("extra") * F.col("students")).alias("n"))
    )
    reach = counted.unionByName(twice).groupBy("tax_code").agg(F.sum("n").alias("_n"))
    return (
        teacher.select("tax_code").distinct()
        .join(reach, "tax_code", "left")
        .select("tax_code", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_students"))
    )


# ---------------------------------------------------------------- set queries

def teachers_matching(teacher: DataFrame, first_name: str, last_name: str) -> DataFrame:
    return teacher.where(matches_ci("first_name", first_name) & matches_ci("last_name", last_name))


def find_teachers_by_head(teacher: DataFrame, degree: DataFrame, course: DataFrame, *, first_name: str = HEAD_FIRST_NAME,
                          last_name: str = HEAD_LAST_NAME, k: int = 2) -> DataFrame:
    """Teachers of at least ``k`` distinct course names in degrees headed by the named person."""
    heads = teachers_matching(teacher, first_name, last_name).select(F.col("tax_code").alias("head"))
    scope = degree.join(heads, "head", "left_semi").select(F.col("name").alias("degree"))
    taught = course.where(F.col("teacher").isNotNull()).join(scope, "degree", "left_semi")
    busy = setops.at_least_k_distinct(taught, ["teacher"], ["name"], k).select(F.col("teacher").alias("tax_code"))
    return teacher.join(busy, "tax_code", "left_semi").select("tax_code", "first_name", "last_name")


def count_course_rooms(lesson: DataFrame) -> DataFrame:
    return setops.distinct_count(lesson, COURSE, ROOM, "n_rooms")


def find_courses_with_most_rooms(lesson: DataFrame) -> DataFrame:
    """Courses using the most distinct (room, building) pairs, every tie kept."""
    return setops.keep_max(count_course_rooms(lesson), "n_rooms").select("course", "degree", "n_rooms")


def find_courses_covering_rooms(course: DataFrame, lesson: DataFrame, *, course_pattern: str = DIVISOR_COURSE,
                                degree_pattern: str = DIVISOR_DEGREE) -> DataFrame:
    """Courses whose lessons use every room of the matching course(s); extra rooms allowed."""
    divisor = lesson.where(matches_ci("course", course_pattern) & matches_ci("degree", degree_pattern)).select(*ROOM)
    candidates = course.select(F.col("name").alias("course"), "degree").distinct()
    found = setops.relational_division(candidates, lesson, divisor, COURSE, ROOM)
    return found.select(F.col("course").alias("name"), "degree")


def find_students_reached_by_teacher(teacher: DataFrame, course: DataFrame, enrolment: DataFrame, student: DataFrame, *,
                                     first_name: str = HEAD_FIRST_NAME, last_name: str = HEAD_LAST_NAME) -> DataFrame:
    """Names of students enrolled in a degree where the named teacher has a course."""
    who = teachers_matching(teacher, first_name, last_name).select(F.col("tax_code").alias("teacher"))
    scope = course.join(who, "teacher", "left_semi").select("degree")
    reached = enrolment.join(scope, "degree", "left_semi").select(F.col("student").alias("tax_code"))
    return student.join(reached, "tax_code", "left_semi").select("first_name", "last_name").distinct()


def course_rooms(lesson: DataFrame) -> DataFrame:
    """Each course's sorted set of distinct (room, building) pairs."""
    return setops.item_sets(lesson, COURSE, ROOM, "rooms")


def find_course_pairs_same_rooms(lesson: DataFrame) -> DataFrame:
    """Pairs of courses with identical room sets, smaller (course, degree) first."""
    return setops.equal_set_pairs(course_rooms(lesson), COURSE, "rooms")


def find_similar_room_sets(lesson: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of different room sets of which at least ``percent`` is common to both, each named by the smallest course that uses it."""
    return similarity.similar_set_pairs(course_rooms(lesson), COURSE, "rooms", percent)


def find_student_twins(student: DataFrame) -> DataFrame:
    """Pairs of students who are probably one person: a typing error apart in tax code, and at most one letter in name.

    Capitals do not count. Codes that differ only in them are one code.
    """
    code, name = F.upper("tax_code"), F.lower(F.concat_ws(" ", "first_name", "last_name"))
    people = student.select(code.alias("tax_code"), name.alias("name")).distinct()
    pairs = similarity.one_edit_apart(people, "tax_code")
    for x in ("_a", "_b"):
        pairs = pairs.join(people.select(*(F.col(c).alias(c + x) for c in people.columns)), "tax_code" + x)
    return pairs.where(F.levenshtein("name_a", "name_b") <= 1).select("tax_code_a", "name_a", "tax_code_b", "name_b")


def classify_room_sets(lesson: DataFrame) -> DataFrame:
    """Each course with the smallest member and the size of its class of equal room sets."""
    return setops.set_classes(course_rooms(lesson), COURSE, "rooms").select(
        "course", "degree", F.col("class_key.course").alias("class_course"), F.col("class_key.degree").alias("class_degree"),
        F.col("class_size").cast("bigint").alias("class_size"),
    )


def estimate_course_rooms(lesson: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Approximate distinct rooms per course with HyperLogLog++ (fixed memory per course).

    ``rsd`` 0.015 gives a relative standard error of about 1.2 %, so estimates
    stay well within 5 % of the exact count; small counts are near exact.
    """
    return lesson.groupBy(*COURSE).agg(
        F.approx_count_distinct(F.struct(*[F.col(c) for c in ROOM]), rsd).cast("double").alias("n_rooms")
    )


# ---------------------------------------------------------------- teacher and room load

def find_teacher_double_bookings(lesson: DataFrame, course: DataFrame) -> DataFrame:
    """Teachers due at two or more different lessons (course or room) on one day and case-folded slot.

    Lessons are joined to their course's teacher; the distinct (course,
    degree, room, building) places per (teacher, day, slot) are counted in a
    two-phase aggregation, so a busy teacher is combined map-side.
    """
    teachers = course.where(F.col("teacher").isNotNull()).select(
        F.col("name").alias("course"), "degree", "teacher"
    ).distinct()
    places = lesson.select("course", "degree", "day", F.lower("slot").alias("slot"), "room", "building").join(teachers, list(COURSE), "inner")
    return (
        setops.distinct_count(places, ["teacher", "day", "slot"], ["course", "degree", "room", "building"], "n_lessons")
        .where(F.col("n_lessons") >= 2)
    )


def find_room_capacity_shortfall(lesson: DataFrame, room: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Lesson rows whose room has fewer seats than the students enrolled in the lesson's degree.

    The student count is the one a course inherits from its degree; rooms
    with unknown seats are not judged. Each room is judged once per degree
    that uses it; lessons are joined only to the pairs that fall short.
    """
    seats = room.where(F.col("seats").isNotNull()).groupBy(F.col("name").alias("room"), "building").agg(F.min("seats").alias("seats"))
    students = derived_enrolment_counts(enrolment).select("degree", F.col("n_enrolled").alias("n_students"))
    used = lesson.select(*ROOM, "degree").distinct()
    short = checkpoint_table(split_join(split_join(used, seats, list(ROOM)), students, ["degree"]).where(F.col("seats") < F.col("n_students")))
    return split_join(lesson, short, [*ROOM, "degree"]).select("course", "degree", "day", "slot", "room", "building", "seats", "n_students")


# ---------------------------------------------------------------- count history

def history_of_counts(degree: DataFrame, log: DataFrame) -> DataFrame:
    """Each degree's stored count after every change that touched it, in (changed_at, change_id) order.

    Each change_id counts once; deltas are those of the maintained count.
    The count after a change is the stored value plus the running sum of the
    degree's deltas so far, computed as a parallel prefix sum so that a
    degree holding most of the feed is still split across tasks.
    """
    from ordo.operators.changes import signed_deltas
    from ordo.operators.sequences import running_sum

    checkpoint_root(log.sparkSession)
    deltas = signed_deltas(log.dropDuplicates(["change_id"]), keep=("change_id", "changed_at"))
    start = degree.select(F.col("name").alias("degree"), F.col("n_enrolled").alias("_start"))
    known = deltas.join(start, "degree", "inner")
    summed = running_sum(known, "degree", ["changed_at", "change_id"], "delta", "_so_far")
    return summed.select(
        "degree", "change_id", "changed_at", F.col("delta").cast("bigint").alias("delta"),
        (F.col("_start") + F.col("_so_far")).cast("bigint").alias("n_enrolled"),
    )


# ---------------------------------------------------------------- per-row derivations

def lesson_times(lesson: DataFrame) -> DataFrame:
    """Start and end (local, no time zone) of every lesson with a known slot."""
    starts, ends = slot_interval("day", "slot")
    return lesson.where(formats.is_slot("slot")).select(
        "course", "degree", "room", "building", starts.alias("starts_at"), ends.alias("ends_at")
    )


def split_addresses(building: DataFrame) -> DataFrame:
    """Street type, street, number and floor of every address that passes the address rule."""
    parts = address_parts("address")
    return building.where(formats.passes(formats.is_address("address"))).select(
        "name", parts["street_type"].alias("street_type"), parts["street"].alias("street"),
        parts["number"].alias("number"), parts["floor"].alias("floor"),
    )


def find_contact_changes(intake: DataFrame, student: DataFrame) -> DataFrame:
    """Intake rows of existing students whose names or email match no stored row of that tax code."""
    s = student.select(
        "tax_code", F.col("first_name").alias("s_first"), F.col("last_name").alias("s_last"), F.col("email").alias("s_email")
    )
    email_eq = F.col("email").eqNullSafe(F.col("s_email"))
    names_eq = F.col("first_name").eqNullSafe(F.col("s_first")) & F.col("last_name").eqNullSafe(F.col("s_last"))
    return (
        intake.select("intake_id", "tax_code", "first_name", "last_name", "email")
        .join(s, "tax_code", "inner")
        .groupBy("intake_id", "tax_code")
        .agg(F.max(email_eq & names_eq).alias("_same"), F.max(email_eq).alias("_email"), F.max(names_eq).alias("_names"))
        .where(~F.col("_same"))
        .select("intake_id", "tax_code", (~F.col("_email")).alias("email_changed"), (~F.col("_names")).alias("name_changed"))
    )


def find_unparseable_move_days(moves: DataFrame) -> DataFrame:
    return moves.where(parse_day("day").isNull()).select("move_id", "day")


# ---------------------------------------------------------------- jobs over (spark, root)

def degree_profile(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("degree", "enrolment"))
    return profile_degrees(t["degree"], t["enrolment"])


def course_student_counts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("course", "enrolment"))
    return count_course_students(t["course"], t["enrolment"])


def rooms_per_building(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("building", "room"))
    return count_building_rooms(t["building"], t["room"])


def teacher_student_reach(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("teacher", "course", "enrolment", "student"))
    return count_teacher_reach(t["teacher"], t["course"], t["enrolment"], t["student"])


def teachers_by_head(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("teacher", "degree", "course"))
    return find_teachers_by_head(t["teacher"], t["degree"], t["course"])


def courses_with_most_rooms(spark: SparkSession, root: str) -> DataFrame:
    return find_courses_with_most_rooms(load_tables(spark, root, ("lesson",))["lesson"])


def courses_covering_rooms(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("course", "lesson"))
    return find_courses_covering_rooms(t["course"], t["lesson"])


def students_reached_by_teacher(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("teacher", "course", "enrolment", "student"))
    return find_students_reached_by_teacher(t["teacher"], t["course"], t["enrolment"], t["student"])


def course_pairs_same_rooms(spark: SparkSession, root: str) -> DataFrame:
    return find_course_pairs_same_rooms(load_tables(spark, root, ("lesson",))["lesson"])


def similar_room_sets(spark: SparkSession, root: str) -> DataFrame:
    return find_similar_room_sets(load_tables(spark, root, ("lesson",))["lesson"])


def student_twins(spark: SparkSession, root: str) -> DataFrame:
    return find_student_twins(load_tables(spark, root, ("student",))["student"])


def course_room_sets(spark: SparkSession, root: str) -> DataFrame:
    sets = course_rooms(load_tables(spark, root, ("lesson",))["lesson"])
    return sets.select("course", "degree", "rooms", F.size("rooms").cast("bigint").alias("n_rooms"))


def room_set_classes(spark: SparkSession, root: str) -> DataFrame:
    return classify_room_sets(load_tables(spark, root, ("lesson",))["lesson"])


def approx_rooms_per_course(spark: SparkSession, root: str) -> DataFrame:
    return estimate_course_rooms(load_tables(spark, root, ("lesson",))["lesson"])


def lesson_intervals(spark: SparkSession, root: str) -> DataFrame:
    return lesson_times(load_tables(spark, root, ("lesson",))["lesson"])


def building_address_parts(spark: SparkSession, root: str) -> DataFrame:
    return split_addresses(load_tables(spark, root, ("building",))["building"])


def student_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("student_intake", "student"))
    return find_contact_changes(t["student_intake"], t["student"])


def unparseable_move_days(spark: SparkSession, root: str) -> DataFrame:
    return find_unparseable_move_days(load_tables(spark, root, ("lesson_moves",))["lesson_moves"])


def teacher_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("lesson", "course"))
    return find_teacher_double_bookings(t["lesson"], t["course"])


def room_capacity_shortfall(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("lesson", "room", "enrolment"))
    return find_room_capacity_shortfall(t["lesson"], t["room"], t["enrolment"])


def degree_count_history(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ("degree", "enrolment_log"))
    return history_of_counts(t["degree"], t["enrolment_log"])
