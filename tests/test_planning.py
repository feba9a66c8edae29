"""Planning queries and text dumps on the hand-made fixture, against answers derived by hand."""

from __future__ import annotations

import datetime
import tempfile

import pytest

import fixture as fx
from ordo.plans import dumps, planning
from ordo.sources.schemas import SCHEMAS

D = datetime.date


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def test_calendar_lists_each_lesson_once_on_its_weekday(spark, t):
    extra = [("Storia", "Lettere", D(2026, 1, 7), "SECONDA", "Aula 1", "Edificio B"), ("Storia", "Lettere", D(2026, 1, 7), "quinta", "Aula 1", "Edificio B")]
    lesson = t["lesson"].union(spark.createDataFrame(extra, SCHEMAS["lesson"]))
    got = {(r.degree, r.week_start, r.slot): r for r in planning.arrange_weeks(lesson).collect()}
    row = got["Lettere", D(2026, 1, 5), "seconda"]
    assert [tuple(x) for x in row.wednesday] == [("Storia", "Aula 1", "Edificio B")] and row.sunday == []
    assert len(got) == 5 and sum(len(day) for r in got.values() for day in r[3:]) == len(fx.LESSONS)


def test_room_supply_counts_slots_with_too_few_rooms(spark, t):
    more = [("Latino", "Lettere", D(2026, 1, 5), "Seconda", "Aula 3", "Edificio B"), ("Retorica", "Lettere", D(2026, 1, 5), "seconda", "Aula 9", "x")]
    lesson = t["lesson"].union(spark.createDataFrame(more, SCHEMAS["lesson"]))
    got = sorted(tuple(r) for r in planning.count_room_supply(t["degree"], t["building"], t["room"], lesson).collect())
    assert got == [("Fisica", 0, 0, 0), ("Ingegneria", 2, 1, 0), ("Lettere", 2, 3, 1)]


def test_copies_are_refused_by_the_first_rule_they_break(spark, t):
    a, b = ("Aula 1", "Edificio A"), ("Aula 1", "Edificio B")
    rows = [
        ("Geometria", "Ingegneria", D(2026, 1, 5), "prima", *a),  # goes a year ahead
        ("Geometria", "Ingegneria", D(2026, 1, 5), "prima", *a),
        ("Geometria", "Ingegneria", D(2026, 1, 5), "quinta", *a),
        ("Greco", "Lettere", D(2026, 1, 5), "terza", *b),
        ("Latino", "Lettere", D(2026, 1, 5), "terza", "Aula 9", "Edificio B"),
        ("Latino", "Lettere", D(2026, 1, 5), "terza", *a),  # a building of another degree
        ("Latino", "Lettere", D(2026, 1, 6), "terza", *b),  # one key, two rooms
        ("Latino", "Lettere", D(2026, 1, 6), "terza", "Aula 3", "Edificio B"),
        ("Storia", "Lettere", D(2026, 1, 6), "terza", *b),  # the room is free, as both above are refused
        ("Latino", "Lettere", D(2026, 1, 7), "prima", *b),  # one room, spelled in two cases
        ("Storia", "Lettere", D(2026, 1, 7), "Prima", *b),
        ("Analisi", "Ingegneria", D(2026, 1, 8), "prima", *a),  # meets the row below, which stands there already
        ("Analisi", "Ingegneria", D(2027, 1, 7), "prima", "Aula 2", "Edificio A"),
    ]
    change = planning.copy_lessons_forward({**t, "lesson": spark.createDataFrame(rows, SCHEMAS["lesson"])})
    refused = sorted((r.course, r.day.day, r.slot, r.room, r.reason) for r in change.result.collect())
    assert refused == sorted([
        ("Geometria", 4, "quinta", "Aula 1", "slot"), ("Greco", 4, "terza", "Aula 1", "course"), ("Latino", 4, "terza", "Aula 9", "room"),
        ("Latino", 4, "terza", "Aula 1", "building"), ("Latino", 5, "terza", "Aula 1", "key"), ("Latino", 5, "terza", "Aula 3", "key"),
        ("Latino", 6, "prima", "Aula 1", "booked"), ("Storia", 6, "Prima", "Aula 1", "booked"), ("Analisi", 7, "prima", "Aula 1", "key"),
    ])
    added = change.tables["lesson"].exceptAll(spark.createDataFrame(rows, SCHEMAS["lesson"])).collect()
    assert sorted((r.course, r.day) for r in added) == [("Analisi", D(2028, 1, 6)), ("Geometria", D(2027, 1, 4)), ("Storia", D(2027, 1, 5))]


def test_courses_never_held(t):
    got = sorted(tuple(r) for r in planning.find_courses_never_held(t["course"], t["lesson"]).collect())
    assert got == [("Analisi", "Lettere"), ("Ottica", "Fisica")]  # Analisi is held in another degree only


def test_dumps_bring_every_value_back(spark):
    # Made-up names with everything that text formats trip over.
    rows = [(None, "", " ", "\\N", 1), ("a,b\"c'\\", "x\r\ny\n", "\t| \u0085", "null", None), ("È ß 漢 🙂", "\x01\x7f", "{}", "NaN", -5), ("È ß 漢 🙂", "\x01\x7f", "{}", "NaN", -5)]
    table = spark.createDataFrame(rows, SCHEMAS["student"])
    folder = _written(dumps.to_text(table))
    loaded, refused = dumps.from_text(spark.read.text(folder), "student")
    assert loaded.exceptAll(table).count() == table.exceptAll(loaded).count() == refused.count() == 0


def test_dumps_with_misfits_and_missing_columns(spark):
    lines = spark.createDataFrame([('{"name":"A","building":"B","floor":"1","seats":null}',), ('{"name":"A","building":"B","floor":"high","seats":"2"}',), ("{oops",)], "value string")
    loaded, refused = dumps.from_text(lines, "room")
    assert [tuple(r) for r in loaded.collect()] == [("A", "B", 1, None)]
    assert {r.record for r in refused.collect()} == {r.value for r in lines.collect()[1:]}
    degree, _ = dumps.from_text(spark.createDataFrame([('{"name":"A","head":null}',)], "value string"), "degree", ("n_enrolled",))
    assert tuple(degree.first()) == ("A", 0, None)


def _written(lines) -> str:
    path = tempfile.mkdtemp(prefix="ordo-test-") + "/dump"
    lines.write.text(path)
    return path
