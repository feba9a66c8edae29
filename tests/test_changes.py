"""Batch changes: planted cases with hand-derived outcomes, and brute-force references for ordered changes.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

import fixture as fx
from ordo.operators import changes as ch
from ordo.plans import audits, catalog
from ordo.plans import changes as plans
from ordo.sources.schemas import SCHEMAS
from ordo.sources.tables import load_rows

D = datetime.date
TS = datetime.datetime


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# ---------------------------------------------------------------- inserts with children

def test_building_and_room_go_in_together(spark, t):
    b = load_rows(spark, "building", [("Edificio D", "Via Nuova 4, 40", "0814444444", None)])
    r = load_rows(spark, "room", [("Aula 9", "Edificio D", 2, 30)])
    c = plans.add_building_with_room_change(t, b, r)
    assert c.tables["building"].count() == 4 and c.tables["room"].count() == 5
    assert c.extras["rejected"].count() == 0


@pytest.mark.parametrize(
    "building,room,reason",
    [
        (("Edificio D", "Via Roma 1, 10", "0814444444", None), ("Aula 9", "Edificio D", 2, 30), "address_exists"),
        (("Edificio D", "Via Nuova 4, 40", "0814444444", None), ("Aula 9", "Edificio D", 2, 0), "child_seats_min"),
        (("Edificio A", "Via Nuova 4, 40", "0814444444", None), ("Aula 9", "Edificio A", 2, 30), "key_exists"),
        (("Edificio D", "Strada 4, 40", "0814444444", None), ("Aula 9", "Edificio D", 2, 30), "address"),
    ],
)
def test_building_refused_takes_its_room_with_it(spark, t, building, room, reason):
    c = plans.add_building_with_room_change(t, load_rows(spark, "building", [building]), load_rows(spark, "room", [room]))
    assert c.tables["building"].count() == 3 and c.tables["room"].count() == 4
    assert reason in {r["reason"] for r in c.extras["rejected"].collect()}


def test_degree_with_unknown_head_is_refused(spark, t):
    d = load_rows(spark, "degree", [("Chimica", 0, "ZZZZZZ00A01A001Z")])
    c_ = load_rows(spark, "course", [("Chimica Organica", "Chimica", fx.T2)])
    c = plans.add_degree_with_course_change(t, d, c_)
    assert c.tables["degree"].count() == 3 and c.tables["course"].count() == len(fx.COURSES)
    ok = plans.add_degree_with_course_change(t, load_rows(spark, "degree", [("Chimica", 0, fx.T2)]), c_)
    assert ok.tables["degree"].count() == 4 and ok.tables["course"].count() == len(fx.COURSES) + 1


# ---------------------------------------------------------------- deletes and renames

def test_delete_degree_cascades_and_drops_orphans(spark, t):
    c = plans.delete_degrees_change(t, spark.createDataFrame([("Fisica",)], "name string"))
    got = {(r[0], r[1]): r[2] for r in c.result.collect()}
    assert got == {
        ("degree", "blocked"): 0, ("degree", "deleted"): 1, ("enrolment", "deleted"): 1,
        ("course", "deleted"): 1, ("building", "nulled"): 0, ("student", "deleted"): 1,
    }
    assert "STDCCC00A01A001C" not in {r[0] for r in c.tables["student"].collect()}


def test_degree_with_taught_lessons_is_blocked_whole(spark, t):
    c = plans.delete_degrees_change(t, spark.createDataFrame([("Lettere",)], "name string"))
    got = {(r[0], r[1]): r[2] for r in c.result.collect()}
    assert got[("degree", "blocked")] == 1 and got[("degree", "deleted")] == 0 and got[("enrolment", "deleted")] == 0
    assert c.tables["enrolment"].count() == len(fx.ENROLMENTS)


def test_restricted_teacher_delete(t):
    c = plans.delete_teachers_restricted_change(t)
    assert rows(c.result) == [(fx.HEAD, True)]
    assert c.tables["teacher"].count() == len(fx.TEACHERS)


def test_orphans_removed_but_students_in_other_degrees_kept(t):
    c = plans.remove_orphan_students_change(t, degree_name="Lettere")
    assert rows(c.result) == [("STDDDD00A01A001D",)]
    assert "STDBBB00A01A001B" in {r[0] for r in c.tables["student"].collect()}


def test_rename_degree_everywhere_or_nowhere(t):
    c = plans.rename_degree_change(t, old="Lettere", new="Lettere Moderne")
    assert dict(rows(c.result)) == {"degree": 1, "enrolment": 2, "course": 3, "building": 1, "lesson": 4}
    assert {r["degree"] for r in c.tables["lesson"].collect()} == {"Ingegneria", "Lettere Moderne"}
    withdrawn = plans.rename_degree_change(t, old="Lettere", new="Fisica")
    assert set(dict(rows(withdrawn.result)).values()) == {0}


# ---------------------------------------------------------------- lesson moves

MOVES = [
    (1, TS(2026, 1, 1, 8), "Analisi", "Ingegneria", "2026/01/05", "prima", "Aula 3", "Edificio B"),
    (2, TS(2026, 1, 1, 9), "Analisi", "Ingegneria", "2026-1-5", "prima", "Aula 9", "Edificio A"),
    (3, TS(2026, 1, 1, 10), "Geometria", "Ingegneria", "2026-1-5", "terza", "Aula 3", "Edificio B"),
    (4, TS(2026, 1, 1, 11), "Analisi", "Ingegneria", "2026-1-5", "PRIMA", "Aula 3", "Edificio B"),
    (5, TS(2026, 1, 1, 12), "Geometria", "Ingegneria", "2026-01-08", "terza", "Aula 1", "Edificio B"),
    (6, TS(2026, 1, 1, 13), "Analisi", "Ingegneria", "2026-1-7", "prima", "Aula 3", "Edificio B"),
    (7, TS(2026, 1, 1, 14), "Latino", "Lettere", "2026-1-7", "prima", "Aula 3", "Edificio B"),
    (8, TS(2026, 1, 1, 15), "Analisi", "Ingegneria", "2026-1-7", "prima", "Aula 1", "Edificio B"),
]


def test_lesson_moves_outcomes(spark, t):
    moves = spark.createDataFrame(MOVES, SCHEMAS["lesson_moves"])
    c = plans.reassign_lesson_rooms_change(t, moves)
    assert dict(rows(c.result)) == {
        1: "bad_day", 2: "no_room", 3: "no_lesson", 4: "moved", 5: "moved", 6: "clash", 7: "clash", 8: "clash",
    }
    after = {(r["course"], r["day"]): (r["room"], r["building"]) for r in c.tables["lesson"].collect()}
    assert after[("Analisi", D(2026, 1, 5))] == ("Aula 3", "Edificio B")
    assert after[("Geometria", D(2026, 1, 8))] == ("Aula 1", "Edificio B")
    assert after[("Latino", D(2026, 1, 7))] == ("Aula 1", "Edificio B")
    assert c.tables["lesson"].count() == len(fx.LESSONS)


# ---------------------------------------------------------------- new students

def intake_rows():
    s = TS(2026, 1, 1)
    return [
        (1, s, "NEWAAA00A01A001A", "Nora", "Nuova", "nora@uni.example", "101", "Ingegneria"),
        (2, s, "NEWAAA00A01A001A", "Nora", "Nuova", "nora@uni.example", "101", "Lettere"),  # same applicant, second degree
        (3, s, "NEWBBB00A01A001B", "Olga", "Otto", "olga@uni.example", "102", "Ingegneria"),
        (4, s, "NEWBBB00A01A001B", "Olga", "Otto", "olga2@uni.example", "102", "Lettere"),  # rows differ
        (5, s, fx.T2, "Mario", "Rossi", "mr@uni.example", "103", "Ingegneria"),  # already a teacher
        (6, s, "NEWCCC00A01A001C", "Pia", "Pi", "pia@uni.example", "10a", "Ingegneria"),  # not a number
        (7, s, "NEWDDD00A01A001D", "Rita", "Rho", "shared@uni.example", "104", "Ingegneria"),
        (8, s, "NEWEEE00A01A001E", "Sara", "Sigma", "shared@uni.example", "105", "Ingegneria"),  # shares an email
        (9, s, "NEWFFF00A01A001F", "Tina", "Tau", "tina@uni.example", "106", "Medicina"),  # unknown degree
        (10, s, "NEWGGG00A01A001G", "Ugo", "Ups", "ugo@uni.example", "1", "Ingegneria"),  # student_no taken
        (11, s, "NEWHHH00A01A001H", "D'Arco", "Vu", "vu@uni.example", "107", "Ingegneria"),  # bad name
        (12, s, "NEWIII00A01A001I", "Zeno", "Zeta", None, "108", "Ingegneria"),  # missing email
    ]


def test_enrol_new_students_all_or_nothing_per_applicant(spark, t):
    intake = spark.createDataFrame(intake_rows(), SCHEMAS["student_intake"])
    c = plans.enrol_new_students_change(t, intake)
    accepted = dict(rows(c.result))
    assert accepted == {i: i in (1, 2) for i in range(1, 13)}
    assert c.tables["student"].count() == len(fx.STUDENTS) + 1
    assert c.tables["enrolment"].count() == len(fx.ENROLMENTS) + 2
    counts = dict(rows(c.tables["degree"].select("name", "n_enrolled")))
    assert counts == {"Ingegneria": 3, "Lettere": 2, "Fisica": 0}
    reasons = {r["intake_id"]: set(r["reasons"]) for r in c.extras["rejected_intake"].collect()}
    assert "inconsistent_rows" in reasons[3] and "tax_code_taken" in reasons[5] and "student_no_format" in reasons[6]
    assert "email_shared" in reasons[7] and "unknown_degree" in reasons[9] and "student_no_taken" in reasons[10]
    assert "person_name" in reasons[11] and "missing_value" in reasons[12]


def test_registration_numbers_of_applicants_compare_as_numbers(spark, t):
    s = TS(2026, 5, 1)
    # Made-up applicants: 0905 is 905, for two people as for one; a space only spoils the row that has it.
    person = lambda i, code, name, no, degree="Ingegneria": (i, s, code, name, "Alfa", f"{name.lower()}@uni.example", no, degree)
    intake = [
        person(1, "NEWAAA00A01A001A", "Anna", "905"), person(2, "NEWBBB00A01A001B", "Bruno", "0905"),
        person(3, "NEWCCC00A01A001C", "Cesare", "0907"), person(4, "NEWCCC00A01A001C", "Cesare", "907", "Lettere"),
        person(5, "NEWDDD00A01A001D", "Dario", "908"), person(6, "NEWEEE00A01A001E", "Elisa", " 908"),
    ]
    c = plans.enrol_new_students_change(t, spark.createDataFrame(intake, SCHEMAS["student_intake"]))
    assert dict(rows(c.result)) == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False}


def test_codes_that_would_become_one_are_left_alone(spark, t):
    # Made-up students, two of them with spellings of one code.
    added = [("newaaa00a01a001a", "A", "A", "a", 21), ("NEWaaa00a01a001a", "B", "B", "b", 22), ("newbbb00a01a001b", "C", "C", "c", 23)]
    tables = {**t, "student": t["student"].union(spark.createDataFrame(added, SCHEMAS["student"]))}
    got = {r.old_tax_code: r.applied for r in plans.rekey_students_change(tables).result.collect()}
    assert got == {"newaaa00a01a001a": False, "NEWaaa00a01a001a": False, "newbbb00a01a001b": True}


def test_adding_enrolments_again_adds_nothing(spark, t):
    at = TS(2026, 5, 1)
    log = [(i, at, "insert", "STDEEE00A01A001E", None, d) for i, d in enumerate(["Fisica", "Fisica", "Storia", None])] + [(9, at, "delete", "STDAAA00A01A001A", "Ingegneria", None)]
    feed = spark.createDataFrame(log + log[:1], SCHEMAS["enrolment_log"])
    c = plans.insert_enrolments_change(t, feed)
    assert dict((r.change_id, r.outcome) for r in c.result.collect()) == {0: "added", 1: "exists", 2: "degree", 3: "null"}
    assert c.tables["enrolment"].count() == t["enrolment"].count() + 1
    again = plans.insert_enrolments_change({**t, **c.tables}, feed)
    assert again.result.where("outcome = 'added'").count() == 0


# ---------------------------------------------------------------- transfers against a brute-force fold

def brute_force_transfers(pairs, requests, degrees):
    state = {}
    for s, d in pairs:
        state.setdefault(s, set()).add(d)
    decisions, deltas = {}, {}
    for rid, at, s, frm, to in sorted(requests, key=lambda r: (r[2] or "", r[1], r[0])):
        held = state.setdefault(s, set())
        ok = to is not None and to != frm and to in degrees and frm in held and to not in held
        if ok:
            held.discard(frm)
            held.add(to)
            deltas[frm] = deltas.get(frm, 0) - 1
            deltas[to] = deltas.get(to, 0) + 1
        decisions[rid] = ok
    final = sorted((s, d) for s, ds in state.items() for d in ds)
    return decisions, final, deltas


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_transfers_match_a_sequential_fold(spark, seed):
    rnd = random.Random(seed)
    degrees = ["D0", "D1", "D2", "D3"]
    students = [f"S{i:02d}" for i in range(25)]
    pairs = sorted({(s, rnd.choice(degrees)) for s in students for _ in range(rnd.randint(0, 2))})
    base = TS(2026, 1, 1)
    requests = []
    for rid in range(2**53 + 1, 2**53 + 121):  # ids that a double cannot hold
        s = rnd.choice(students[:10])  # a few busy students give long chains
        frm = rnd.choice(degrees)
        to = rnd.choice(degrees + [None, "Unknown"])
        at = base + datetime.timedelta(minutes=rnd.randint(0, 30))  # ties on time fall back to request_id
        requests.append((rid, at, s, frm, to))
    enrolment = spark.createDataFrame(pairs + pairs[:3], SCHEMAS["enrolment"])  # repeated rows count once
    degree = spark.createDataFrame([(d, 10, None) for d in degrees], SCHEMAS["degree"])
    transfers = spark.createDataFrame(requests, SCHEMAS["transfers"])
    c = plans.transfer_students_change({"enrolment": enrolment, "degree": degree}, transfers)
    want_decisions, want_final, want_deltas = brute_force_transfers(pairs, requests, set(degrees))
    assert dict(rows(c.result)) == want_decisions
    assert rows(c.tables["enrolment"]) == want_final
    assert dict(rows(c.tables["degree"].select("name", "n_enrolled"))) == {d: 10 + want_deltas.get(d, 0) for d in degrees}


# ---------------------------------------------------------------- the change feed against sequential application

def brute_force_log(pairs, log):
    state = set(pairs)
    seen = set()
    for cid, at, op, s, old, new in sorted(log, key=lambda r: (r[1], r[0])):
        if cid in seen:
            continue
        seen.add(cid)
        if op in ("delete", "update") and old is not None:
            state.discard((s, old))
        if op in ("insert", "update") and new is not None:
            state.add((s, new))
    return sorted(state)


def brute_force_deltas(log):
    out, seen = {}, set()
    for cid, at, op, s, old, new in log:
        if cid in seen:
            continue
        seen.add(cid)
        if op == "insert" and new is not None:
            out[new] = out.get(new, 0) + 1
        elif op == "delete" and old is not None:
            out[old] = out.get(old, 0) - 1
        elif op == "update" and old != new:
            if old is not None:
                out[old] = out.get(old, 0) - 1
            if new is not None:
                out[new] = out.get(new, 0) + 1
    return out


def random_log(seed, n=200):
    rnd = random.Random(seed)
    degrees = ["D0", "D1", "D2", None]
    base = TS(2026, 1, 1)
    log = []
    for cid in range(1, n + 1):
        op = rnd.choice(["insert", "delete", "update", "update", "INSERT", "rename"])
        at = base + datetime.timedelta(hours=cid - rnd.choice([0, 0, 0, 30]))  # some arrive late
        log.append((cid, at, op, f"S{rnd.randint(0, 9)}", rnd.choice(degrees), rnd.choice(degrees)))
    return log + [r for r in log if r[0] % 17 == 0]  # some changes arrive twice


@pytest.mark.parametrize("seed", [4, 5])
def test_log_merge_matches_sequential_application(spark, seed):
    log = random_log(seed)
    pairs = [(f"S{i}", "D0") for i in range(5)] + [("S1", "D1")]
    got = plans.merge_enrolment_log(spark.createDataFrame(pairs, SCHEMAS["enrolment"]), spark.createDataFrame(log, SCHEMAS["enrolment_log"]))
    assert rows(got) == brute_force_log(pairs, log)


@pytest.mark.parametrize("seed", [6, 7])
def test_maintained_counts_match_recount(spark, seed):
    log = random_log(seed)
    degree = spark.createDataFrame([("D0", 5, None), ("D1", 0, None), ("D2", 2, None)], SCHEMAS["degree"])
    c = plans.maintain_enrolment_counts_change({"degree": degree}, spark.createDataFrame(log, SCHEMAS["enrolment_log"]))
    want = brute_force_deltas(log)
    assert dict(rows(c.result)) == {"D0": 5 + want.get("D0", 0), "D1": want.get("D1", 0), "D2": 2 + want.get("D2", 0)}


# ---------------------------------------------------------------- ingest laws

def test_ingest_laws(spark, sf001):
    from ordo.plans import catalog
    from ordo.sources.tables import load_tables
    from ordo.sources.schemas import TIMETABLE

    t = load_tables(spark, sf001, TIMETABLE)
    c = plans.ingest_change(t)
    for name in TIMETABLE:
        kept, quarantined = c.tables[name], c.extras[f"quarantine_{name}"]
        assert kept.count() + quarantined.count() == t[name].count()
        assert audits.value_violations({name: kept}, catalog.QUARANTINE_FAMILIES).count() == 0
        assert quarantined.where(F.size("rules") == 0).count() == 0
    # every input row lands in exactly one output, unchanged
    lesson_back = c.tables["lesson"].unionByName(c.extras["quarantine_lesson"].drop("rules"))
    assert lesson_back.exceptAll(t["lesson"]).count() == 0 and t["lesson"].exceptAll(lesson_back).count() == 0


def test_except_distinct_is_set_difference(spark):
    from ordo.operators.setops import except_distinct

    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    right = spark.createDataFrame([("b",)], "v string")
    got = [tuple(r) for r in except_distinct(left, right).collect()]
    assert len(got) == 2 and set(got) == {("a",), (None,)}


def test_delete_cascade_withdraws_blocked_roots_whole(spark):
    # Made-up tables: parent p, cascading child c, restricting grandchild g, and n set free on delete.
    tables = {
        "p": spark.createDataFrame([("p1",), ("p2",), ("p3",)], "id string"),
        "c": spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", "p2"), ("c4", "p3")], "id string, pid string"),
        "g": spark.createDataFrame([("g1", "c1"), ("g2", None)], "id string, cid string"),
        "n": spark.createDataFrame([("n1", "p1"), ("n2", "p2"), ("n3", None)], "id string, pid string"),
    }
    references = [
        ("c", ["pid"], "p", ["id"], "cascade"),
        ("g", ["cid"], "c", ["id"], "restrict"),
        ("n", ["pid"], "p", ["id"], "set_null"),
    ]
    res = ch.delete_cascade(tables, references, "p", spark.createDataFrame([("p1",), ("p2",)], "id string"))
    assert rows(res.blocked) == [("p1",)]
    assert rows(res.tables["p"]) == [("p1",), ("p3",)]
    assert rows(res.tables["c"]) == [("c1", "p1"), ("c4", "p3")]
    assert rows(res.deleted["c"]) == [("c2", "p2"), ("c3", "p2")]
    got_n = sorted((r[0], r[1] or "") for r in res.tables["n"].collect())
    assert got_n == [("n1", "p1"), ("n2", ""), ("n3", "")]
    assert "g" not in res.tables


def test_insert_validated_refuses_colliding_rows(spark, t):
    batch = load_rows(spark, "room", [("Aula 5", "Edificio A", 0, 10), ("Aula 5", "Edificio A", 1, 20), ("Aula 6", "Edificio C", -2, 5), ("Aula 7", "Edificio C", 0, 5)])
    rules = ch.BatchRules(key=["name", "building"], row_rules=catalog.rules_for("room", ["min_values"]))
    table, rejected = ch.insert_validated(t["room"], batch, rules)
    assert table.count() == len(fx.ROOMS) + 1
    assert sorted((r["name"], tuple(r["reasons"])) for r in rejected.collect()) == [
        ("Aula 5", ("key_repeated",)), ("Aula 5", ("key_repeated",)), ("Aula 6", ("floor_min",)),
    ]


def test_update_where_ignores_unmatched_changes(spark, t):
    changes = spark.createDataFrame([("Aula 1", "Edificio A", 9), ("Aula 9", "Edificio Z", 1)], "name string, building string, new_floor int")
    out = ch.update_where(t["room"], changes, ["name", "building"], {"floor": "new_floor"})
    assert rows(out.select("name", "building", "floor")) == [
        ("Aula 1", "Edificio A", 9), ("Aula 1", "Edificio B", 0), ("Aula 2", "Edificio A", 1), ("Aula 3", "Edificio B", -1),
    ]


def test_running_sum_splits_a_hot_key_and_stays_exact(spark):
    from ordo.operators.sequences import running_sum

    rnd = random.Random(9)
    # Made-up events: key 'hot' holds most rows; ties on time are broken by the id.
    events = [("hot" if rnd.random() < 0.8 else f"k{rnd.randint(0, 3)}", i, rnd.randint(0, 50), rnd.choice([-1, 1, 2])) for i in range(400)]
    df = spark.createDataFrame(events, "key string, id int, at int, v int")
    got = {(r["key"], r["id"]): r["running"] for r in running_sum(df, "key", ["at", "id"], "v", partitions=6).collect()}
    want, totals = {}, {}
    for key, i, at, v in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        totals[key] = totals.get(key, 0) + v
        want[(key, i)] = totals[key]
    assert got == want
