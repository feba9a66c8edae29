"""A key holding a third of all rows: results stay exact when joins are split by skew handling.

The hot rows are made up for the test: copies of one lesson, added to the
sample lessons, so one key, one room and one course hold a third of the table.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck, sql_rows
from ordo.operators.joins import split_join
from ordo.plans import audits
from ordo.plans import queries as q
from ordo.plans.reference_sql import BY_QUERY

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def hot_root(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot"))
    for f in os.listdir(sf001):
        if f.endswith(".parquet") and f != "lesson.parquet":
            os.symlink(os.path.join(sf001, f), os.path.join(root, f))
    lesson = spark.read.parquet(os.path.join(sf001, "lesson.parquet"))
    n = lesson.count()
    hot = lesson.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_copy")
    lesson.unionByName(hot).repartition(4).write.parquet(os.path.join(root, "lesson.parquet"))
    return root


@pytest.fixture()
def skewed_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


JOBS = {
    "check_primary_keys": audits.check_primary_keys,
    "double_bookings": audits.double_bookings,
    "lessons_outside_degree_buildings": audits.lessons_outside_degree_buildings,
    "dangling_references": audits.dangling_references,
    "course_room_sets": q.course_room_sets,
    "courses_with_most_rooms": q.courses_with_most_rooms,
    "courses_covering_rooms": q.courses_covering_rooms,
    "course_pairs_same_rooms": q.course_pairs_same_rooms,
    "teacher_double_bookings": q.teacher_double_bookings,
}


def test_hot_key_is_reported(skewed_session, hot_root):
    rows = audits.check_primary_keys(skewed_session, hot_root).where("rule = 'pk_repeat'")
    assert rows.groupBy("row_key").count().agg(F.max("count")).first()[0] > 10000


def test_the_partition_of_a_hot_key_is_split(skewed_session):
    # Made up: a third of the rows share key 0, and their payloads do not compress.
    rows = skewed_session.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("v"))
    for how in ("inner", "left"):
        df = split_join(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], how)
        assert len(got := df.collect()) == 60_000 and max(r.n for r in got) == 20_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_exact_under_a_hot_key(skewed_session, hot_root, name):
    got = JOBS[name](skewed_session, hot_root).collect()
    want = sql_rows(duck(hot_root), BY_QUERY[name])
    assert diff(got, want) == ([], [])
