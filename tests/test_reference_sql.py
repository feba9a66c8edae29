"""Every job with reference SQL returns exactly the rows that SQL returns (as multisets)."""

from __future__ import annotations

import importlib

import pytest

from compare import diff, duck, sql_rows
from ordo.plans.reference_sql import BY_QUERY

MODULES = ("ordo.plans.audits", "ordo.plans.queries", "ordo.plans.orders", "ordo.plans.changes", "ordo.plans.planning", "ordo.plans.profiling", "ordo.plans.exams", "ordo.plans.dumps", "ordo.plans.history", "ordo.plans.repairs", "ordo.streaming.jobs")


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, sf001, name):
    got = job(name)(spark, sf001).collect()
    want = sql_rows(duck(sf001), BY_QUERY[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


# Tables with nulls, repeated rows and repeated keys.
ODD_CASES = sorted(BY_QUERY)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = job(name)(spark, odd).collect()
    want = sql_rows(duck(odd), BY_QUERY[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
