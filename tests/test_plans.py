"""Plan shape: set queries and the overlap check use equi-joins and built-in expressions only."""

from __future__ import annotations

import re

import pytest

from ordo.plans import audits, orders
from ordo.plans import queries as q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLANS = {
    "teachers_by_head": q.teachers_by_head,
    "courses_with_most_rooms": q.courses_with_most_rooms,
    "courses_covering_rooms": q.courses_covering_rooms,
    "students_reached_by_teacher": q.students_reached_by_teacher,
    "course_pairs_same_rooms": q.course_pairs_same_rooms,
    "room_set_classes": q.room_set_classes,
    "teacher_student_reach": q.teacher_student_reach,
    "student_teacher_overlap": audits.student_teacher_overlap,
    "check_primary_keys": audits.check_primary_keys,
    "dangling_references": audits.dangling_references,
    "order_pairs_same_suppliers": orders.order_pairs_same_suppliers,
    "customers_covering_priorities": orders.customers_covering_priorities,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_cross_product_or_python_udf(spark, sf001, name):
    plan = physical_plan(PLANS[name](spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_row_checks_prune_columns_and_stay_in_generated_code(spark, sf001):
    df = audits.check_slots(spark, sf001)
    plan = physical_plan(df)
    assert "WholeStageCodegen" in plan or "*(" in plan
    df_emails = audits.check_emails(spark, sf001)
    scans = [line for line in physical_plan(df_emails).splitlines() if "FileScan" in line]
    assert scans and all("phone" not in s for s in scans)


def test_scans_read_only_needed_columns_with_filters_pushed(spark, sf001):
    plan = physical_plan(q.courses_covering_rooms(spark, sf001))
    lesson_scans = [line for line in plan.splitlines() if "FileScan" in line and "lesson.parquet" in line]
    assert lesson_scans
    for scan in lesson_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "day" not in schema and "slot" not in schema
        assert "PushedFilters: [IsNotNull(" in scan


def test_approximate_room_counts_within_five_percent(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in q.approx_rooms_per_course(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in q.count_course_rooms(spark.read.parquet(f"{sf001}/lesson.parquet")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
