"""Joins of similar sets and texts against comparing every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

from ordo.operators import similarity
from ordo.plans import queries


def test_similar_sets_match_every_pair_compared(spark):
    rnd = random.Random(5)
    base = [rnd.sample(range(40), rnd.randint(1, 25)) for _ in range(12)]
    sets = {f"s{i:03}": frozenset(x for x in rnd.choice(base) if rnd.random() < 0.93) | {99} for i in range(150)}  # 99 is in all
    sets |= {f"copy{i}": sets["s000"] for i in range(20)} | {"empty": frozenset()}
    table = spark.createDataFrame([(g, sorted(s)) for g, s in sets.items()], "g string, items array<int>")
    names = {}
    for g, s in sorted(sets.items()):
        names.setdefault(s, g)
    for percent in (80, 35, 100):
        want = set()
        for (s, a), (t, b) in combinations(sorted(names.items(), key=lambda x: x[1]), 2):
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                want.add((a, b, len(s), len(t), len(s & t)))
        got = [tuple(r) for r in similarity.similar_set_pairs(table, ["g"], percent=percent).collect()]
        assert len(got) == len(set(got)) and set(got) == want and bool(want) == (percent < 100)
    assert similarity.similar_set_pairs(table.limit(0), ["g"]).count() == 0


def test_different_sets_with_common_items_are_not_compared_in_full(spark):
    """Any two of 300 sets share 10 of their 30 items, among them the rarest of both, but no two are similar."""
    sets = spark.sql("select id, transform(sequence(0, 29), i -> if(i < 10, i, 100 + id * 20 + i)) as items from range(300)")
    sets = sets.union(spark.sql("select 1000 + id, transform(sequence(0, 29), i -> 100000 + i + id) as items from range(2)"))
    pairs = similarity.similar_set_pairs(sets, ["id"])
    assert [(r.id_a, r.id_b, r.n_shared) for r in pairs.collect()] == [(1000, 1001, 29)]
    joins = re.findall(r"Join \[_t#[^\n]*", pairs._jdf.queryExecution().executedPlan().toString())
    assert joins and not any("array_intersect" in j for j in joins)


def one_edit(a: str) -> set[str]:
    """All texts over the letters a to c that one edit makes of ``a``."""
    less = [(i, a[:i] + a[i + 1 :]) for i in range(len(a))]
    more = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in "abc"}
    changed = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in "abc"}
    moved = {x[:j] + a[i] + x[j:] for i, x in less for j in range(len(x) + 1)}
    return ({x for _, x in less} | more | changed | moved) - {a}


def test_texts_one_edit_apart_match_all_edits(spark):
    rnd = random.Random(6)
    texts = {"".join(rnd.choice("abc") for _ in range(rnd.randint(0, 7))) for _ in range(200)}
    table = spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "v string")
    got = [tuple(r) for r in similarity.one_edit_apart(table, "v").collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in texts for b in one_edit(a) & texts if a < b}


def test_student_twins_need_a_like_code_and_name(spark):
    rows = [
        ("ABC123", "Anna", "Rossi"), ("ABC132", "anna", "Rossi"), ("abc123", "Anna", "Rossi"), ("ABC124", "Bruno", "Verdi"),
        ("ABC12", "Anna", "Rosi"), ("XYZ999", "Anna", "Rossi"), (None, "Anna", "Rossi"), ("ABC125", None, None),
    ]
    got = queries.find_student_twins(spark.createDataFrame(rows, "tax_code string, first_name string, last_name string"))
    assert {(r.tax_code_a, r.tax_code_b) for r in got.collect()} == {("ABC123", "ABC132"), ("ABC12", "ABC123"), ("ABC12", "ABC132")}
