"""Set queries and cross-table checks on the hand-made fixture, against answers derived by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

import fixture as fx
from ordo.plans import audits
from ordo.plans import queries as q


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_teachers_by_head_counts_names_once_and_keeps_trailing_space_apart(t):
    got = rows(q.find_teachers_by_head(t["teacher"], t["degree"], t["course"]))
    assert [r[0] for r in got] == sorted([fx.T3, fx.T4])


def test_courses_with_most_rooms_keeps_ties(t):
    assert rows(q.find_courses_with_most_rooms(t["lesson"])) == [("Analisi", "Ingegneria", 3), ("Storia", "Lettere", 3)]


def test_courses_with_most_rooms_empty_input(spark, t):
    assert rows(q.find_courses_with_most_rooms(t["lesson"].limit(0))) == []


def test_courses_covering_rooms_allows_extra_rooms(t):
    got = rows(q.find_courses_covering_rooms(t["course"], t["lesson"], course_pattern="^Geometria$", degree_pattern="ingegneria"))
    assert got == [("Analisi", "Ingegneria"), ("Geometria", "Ingegneria"), ("Storia", "Lettere")]


def test_courses_covering_rooms_empty_divisor_returns_every_course(t):
    got = rows(q.find_courses_covering_rooms(t["course"], t["lesson"], course_pattern="no such course", degree_pattern="x"))
    assert got == sorted({(c[0], c[1]) for c in fx.COURSES})


def test_students_reached_by_teacher_merges_namesakes(t):
    got = rows(q.find_students_reached_by_teacher(t["teacher"], t["course"], t["enrolment"], t["student"], first_name="mario", last_name="ROSSI"))
    assert got == [("Ada", "Alfa"), ("Bruno", "Beta")]
    assert rows(q.find_students_reached_by_teacher(t["teacher"], t["course"], t["enrolment"], t["student"])) == [("Carla", "Gamma")]


def test_course_pairs_same_rooms(t):
    assert rows(q.find_course_pairs_same_rooms(t["lesson"])) == [("Analisi", "Ingegneria", "Storia", "Lettere")]


def test_room_set_classes_agree_with_pairs(t):
    classes = {(r[0], r[1]): (r[2], r[3], r[4]) for r in q.classify_room_sets(t["lesson"]).collect()}
    assert classes[("Storia", "Lettere")] == ("Analisi", "Ingegneria", 2)
    assert classes[("Latino", "Lettere")] == ("Latino", "Lettere", 1)
    assert ("Ottica", "Fisica") not in classes


def test_degree_profile_and_stale_counts(t):
    assert rows(q.profile_degrees(t["degree"], t["enrolment"])) == [
        ("Fisica", None, 0, 1), ("Ingegneria", fx.HEAD, 2, 2), ("Lettere", fx.HEAD, 1, 2),
    ]
    assert rows(audits.find_stale_enrolment_counts(t["degree"], t["enrolment"])) == [("Fisica", 0, 1), ("Lettere", 1, 2)]


def test_teacher_student_reach(t):
    got = dict(rows(q.count_teacher_reach(t["teacher"], t["course"], t["enrolment"], t["student"])))
    assert got == {fx.HEAD: 1, fx.T2: 3, fx.T3: 2, fx.T4: 2}


def test_counts_per_parent_keep_zeros(t):
    assert rows(q.count_building_rooms(t["building"], t["room"])) == [("Edificio A", 2), ("Edificio B", 2), ("Edificio C", 0)]
    counts = dict(((r[0], r[1]), r[2]) for r in q.count_course_students(t["course"], t["enrolment"]).collect())
    assert counts[("Ottica", "Fisica")] == 1 and counts[("Analisi ", "Ingegneria")] == 2


def test_double_bookings_fold_slot_case(t):
    assert rows(audits.find_double_bookings(t["lesson"])) == [("Aula 1", "Edificio B", datetime.date(2026, 1, 7), "prima", 2)]


def test_cross_table_rules(t):
    assert rows(audits.find_students_without_enrolment(t["student"], t["enrolment"])) == [("STDEEE00A01A001E",)]
    assert rows(audits.find_missing_required_children(t["degree"], t["course"], t["building"], t["room"])) == [
        ("building_without_room", "building", "Edificio C"), ("degree_without_building", "degree", "Fisica"),
    ]
    assert rows(audits.find_heads_not_teaching(t["degree"], t["course"])) == [("Ingegneria", fx.HEAD), ("Lettere", fx.HEAD)]
    outside = audits.find_lessons_outside_degree_buildings(t["lesson"], t["building"])
    assert sorted((r["course"], r["building"]) for r in outside.collect()) == [
        ("Analisi", "Edificio B"), ("Storia", "Edificio A"), ("Storia", "Edificio A"),
    ]


def test_overlap_by_code_or_email(spark, t):
    # A made-up student sharing the teacher's email, and one sharing the teacher's tax code.
    extra = spark.createDataFrame(
        [("STDFFF00A01A001F", "Fabio", "Eta", "m.rossi@uni.example", 6), (fx.T3, "Luigi", "Verdi", "lv@uni.example", 7)],
        t["student"].schema,
    )
    got = rows(audits.find_student_teacher_overlap(t["student"].unionByName(extra), t["teacher"]))
    assert got == [("STDFFF00A01A001F", fx.T2, False, True), (fx.T3, fx.T3, True, False)]


def test_audit_is_clean_of_key_rules_on_the_fixture(t):
    rules = {r["rule"] for r in audits.audit(t).collect()}
    assert "pk_repeat" not in rules and "foreign_key" not in rules and "unique" not in rules
    assert {"double_booking", "no_enrolment", "stale_count", "head_not_teaching", "lesson_building_degree"} <= rules


def test_teacher_double_bookings(spark, t):
    # A made-up extra lesson: the teacher of 'Analisi ' also has Geometria at the same day and slot.
    extra = spark.createDataFrame([("Geometria", "Ingegneria", datetime.date(2026, 1, 12), "Quarta", "Aula 2", "Edificio A")], t["lesson"].schema)
    assert rows(q.find_teacher_double_bookings(t["lesson"], t["course"])) == []
    got = rows(q.find_teacher_double_bookings(t["lesson"].unionByName(extra), t["course"]))
    assert got == [(fx.T3, datetime.date(2026, 1, 12), "quarta", 2)]


def test_room_capacity_shortfall(spark, t):
    assert rows(q.find_room_capacity_shortfall(t["lesson"], t["room"], t["enrolment"])) == []
    small = t["room"].withColumn("seats", F.when(F.col("name") == "Aula 2", 1).otherwise(F.col("seats")))
    got = rows(q.find_room_capacity_shortfall(t["lesson"], small, t["enrolment"]).select("course", "day", "seats", "n_students"))
    assert got == [
        ("Analisi", datetime.date(2026, 1, 6), 1, 2), ("Geometria", datetime.date(2026, 1, 10), 1, 2), ("Storia", datetime.date(2026, 1, 6), 1, 2),
    ]


def test_teacher_reach_counts_a_student_of_many_degrees_once(spark):
    # Made up: T1 teaches in four degrees, and S1 is in all of them.
    course = spark.createDataFrame([(f"C{i}", f"D{i}", "T1") for i in range(4)] + [("C9", "D0", "T2")], "name string, degree string, teacher string")
    enrolment = spark.createDataFrame([("S1", f"D{i}") for i in range(4)] + [("S2", "D0"), ("S2", "D2"), ("S2", "D9"), ("S3", "D3"), ("S9", "D0")], "student string, degree string")
    student = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "tax_code string")
    teacher = spark.createDataFrame([("T1",), ("T2",), ("T3",)], "tax_code string")
    got = q.count_teacher_reach(teacher, course, enrolment, student)
    assert {tuple(r) for r in got.collect()} == {("T1", 3), ("T2", 2), ("T3", 0)}
