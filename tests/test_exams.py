"""Exam plans keep their promises, whatever days and seats they choose."""

from __future__ import annotations

import random
from collections import defaultdict

from compare import duck
from ordo.plans import exams


def check_days(members, day):
    """No member has two groups on one day, and each group needs its day."""
    groups = defaultdict(set)
    for g, m in members:
        groups[m].add(g)
    near = defaultdict(set)
    for together in groups.values():
        for g in together:
            near[g] |= together - {g}
    assert set(day) == {g for g, _ in members}
    for g, d in day.items():
        others = {day[x] for x in near[g]}
        assert d not in others and set(range(1, d)) <= others


def test_days_are_free_of_clashes_in_any_number_of_blocks(spark):
    rnd = random.Random(4)
    members = sorted({(f"g{rnd.randrange(30)}", rnd.randrange(60)) for _ in range(150)} | {(f"g{i}", 99) for i in range(8)})
    table = spark.createDataFrame(members, "g string, m int")
    for block in (1000, 11):
        check_days(members, {r.g: r.day for r in exams.assign_days(table, "g", "m", block).collect()})
    assert exams.assign_days(table.limit(0), "g", "m").count() == 0


def test_exam_plan_seats_every_student_it_can(spark, odd):
    got = exams.exam_days(spark, odd).collect()
    con = duck(odd)
    want = con.execute("SELECT DISTINCT student, degree FROM enrolment WHERE degree IN (SELECT name FROM degree)").fetchall()
    assert sorted((r.student, r.degree) for r in got) == sorted(want)
    days = defaultdict(set)
    for r in got:
        days[r.degree].add(r.exam_day)
    assert all(len(d) == 1 for d in days.values())
    check_days([(d, s) for s, d in want], {g: min(d) for g, d in days.items()})
    seats = {
        (d, name, b): n for d, name, b, n in con.execute(
            "SELECT DISTINCT b.degree, r.name, r.building, r.seats FROM room r JOIN building b ON b.name = r.building WHERE r.seats > 0 AND b.degree IS NOT NULL"
        ).fetchall()
    }
    taken = [(r.degree, r.room, r.building, r.seat) for r in got if r.seat is not None]
    assert len(set(taken)) == len(taken) and all(1 <= n <= seats[d, room, b] for d, room, b, n in taken)
    for d in days:
        pupils = sum(r.degree == d for r in got)
        assert sum(t[0] == d for t in taken) == min(pupils, sum(n for (x, _, _), n in seats.items() if x == d))
