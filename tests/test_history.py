"""Enrolment periods, a night's changes, and repaired timetables on the hand-made fixture, against answers derived by hand."""

from __future__ import annotations

import datetime

import pytest

import fixture as fx
from ordo.operators.changes import changed_keys
from ordo.plans import changes, repairs
from ordo.plans.audits import audit
from ordo.sources.schemas import SCHEMAS, TIMETABLE
from ordo.sources.tables import checkpoint_tables, load_tables

D = datetime.date
ADA, BRUNO, CARLA, _, ELIO = (s[0] for s in fx.STUDENTS)
NEW = "STDFFF00A01A001F"


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, day)


def test_changed_keys_compare_sets_of_rows(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "k string, v int")
    old = frame(("same", 1), ("same", 1), ("null", None), ("gone", 1), ("more", 1), ("swap", 1), (None, 1))
    new = frame(("same", 1), ("null", None), ("new", 1), ("more", 1), ("more", 2), ("swap", 2), (None, 2))
    got = {tuple(r) for r in changed_keys(old, new, ["k"]).collect()}
    assert got == {("gone", "removed"), ("new", "added"), ("more", "changed"), ("swap", "changed"), (None, "changed")}


def requests(spark):
    """One request of each kind that applies, and one that is refused; all made up."""
    intake = [
        (1, at(1), NEW, "Fabio", "Zeta", "fabio@uni.example", "77", "Fisica"),
        (2, at(1), "STDGGG00A01A001G", "Gina", "Eta", "gina@uni.example", "78", "Astrologia"),
    ]
    transfers = [(1, at(1), ADA, "Ingegneria", "Lettere"), (2, at(1), ELIO, "Fisica", "Lettere")]
    moves = [
        (1, at(1), "Geometria", "Ingegneria", "2026-1-10", "terza", "Aula 1", "Edificio A"),
        (2, at(1), "Geometria", "Ingegneria", "2026-1-9", "terza", "Aula 99", "Edificio A"),
    ]
    return [spark.createDataFrame(r, SCHEMAS[n]) for n, r in (("student_intake", intake), ("transfers", transfers), ("lesson_moves", moves))]


def test_consistent_rows_count_under_the_first_rule_they_break(spark, t):
    teachers = [(*r[:4], "12") if r[0] == fx.T4 else r for r in fx.TEACHERS]  # a bad phone: two courses lose their teacher
    mail = {CARLA: fx.TEACHERS[1][3], BRUNO: fx.TEACHERS[3][3]}  # only the first teacher is still there to collide with
    students = [(*r[:3], mail.get(r[0], r[3]), r[4]) for r in fx.STUDENTS]
    raw = {**t, "teacher": spark.createDataFrame(teachers, SCHEMAS["teacher"]), "student": spark.createDataFrame(students + students[:1], SCHEMAS["student"])}
    change = repairs.keep_consistent_rows(raw)
    assert {r[0]: tuple(r)[1:] for r in change.result.collect()} == {
        "teacher": (4, 0, 1, 0, 0, 3), "student": (6, 1, 0, 1, 1, 3), "degree": (3, 0, 0, 0, 0, 3), "enrolment": (5, 0, 0, 0, 1, 4),
        "course": (7, 0, 0, 0, 2, 5), "building": (3, 0, 0, 0, 0, 3), "room": (4, 0, 0, 0, 0, 4), "lesson": (11, 0, 0, 2, 3, 6),
    }
    assert {tuple(r)[:2] for r in change.tables["degree"].collect()} == {("Ingegneria", 2), ("Lettere", 2), ("Fisica", 0)}
    assert sorted((r.tax_code, r.reason, r.n_rows) for r in change.extras["refused_student"].collect()) == [
        (ADA, "repeats", 1), (CARLA, "collisions", 1), (ELIO, "unsupported", 1),
    ]


def test_consistent_tables_pass_the_audit(spark, sf001):
    kept = checkpoint_tables(repairs.keep_consistent_rows(load_tables(spark, sf001, TIMETABLE)).tables)
    found = {r.rule for r in audit(kept).select("rule").distinct().collect()}
    # Only rules that the schema does not declare may still be broken.
    assert found <= {"degree_without_course", "degree_without_building", "building_without_room", "head_not_teaching", "lesson_building_degree"}


def test_lessons_get_free_rooms_of_their_degree(spark, t):
    more = [
        ("Arte", "Lettere", D(2026, 1, 7), "prima", "Aula 1", "Edificio B"),  # stays, being first by name
        ("Zoologia", "Lettere", D(2026, 1, 7), "prima", "Aula 9", "Edificio B"),  # no room is left
    ]
    lesson = t["lesson"].union(spark.createDataFrame(more + more[:1], SCHEMAS["lesson"]))
    change = repairs.find_free_rooms({**t, "lesson": lesson})
    assert {(r.course, r.day.day, r.room, r.moved, r.new_room, r.new_building) for r in change.result.collect()} == {
        ("Analisi", 7, "Aula 1", True, "Aula 1", "Edificio A"), ("Storia", 5, "Aula 1", True, "Aula 1", "Edificio B"),
        ("Storia", 6, "Aula 2", True, "Aula 1", "Edificio B"), ("Latino", 7, "Aula 1", True, "Aula 3", "Edificio B"),
        ("Zoologia", 7, "Aula 9", False, None, None),
    }
    after = change.tables["lesson"]
    assert after.count() == lesson.count() and after.where("course = 'Latino'").first().room == "Aula 3"
