"""What large tables cost: rows read by one task, and tables that are read but not shuffled."""

from __future__ import annotations

import glob
import re

import pytest

from ordo.operators import checks
from ordo.operators.joins import key_hashes, rows_by_hash, rows_maybe_sharing
from ordo.plans import audits, dumps, queries
from ordo.session import SCAN_BYTES, SCAN_BYTES_CONF, SHUFFLE_BYTES_CONF, bound_scans
from ordo.sources.schemas import SCHEMAS, TIMETABLE
from ordo.sources.tables import load_tables


@pytest.fixture()
def small_broadcasts(spark):
    """Broadcast only what takes 10 kB, so that a few thousand rows count as a large table."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "10k")
    yield
    spark.conf.set(name, before)


def shuffled_lessons(df) -> list[str]:
    """Shuffles in the plan of ``df`` that carry lessons row by row, not combined before."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    steps = r"(?:[^\n]*(?:Project|Filter|ColumnarToRow)[^\n]*\n)*"
    return re.findall(r"Exchange hashpartitioning\([^\n]*\n" + steps + r"[^\n]*FileScan parquet \[[^\]]*day#", plan)


@pytest.fixture()
def large(spark, scratch):
    """3,000 rooms and courses of 10 students each, made up for the test; one lesson has an unknown room, and one room has too few seats."""
    name = "md5(cast(id as string))"
    rows = {
        "room": f"{name} as name, 'A' as building, 1 as floor, if(id = 7, 5, 50) as seats",
        "course": f"{name} as name, 'D' as degree, 'T' as teacher",
        "lesson": f"{name} as course, 'D' as degree, date'2026-01-07' as day, 'prima' as slot, if(id = 9, 'none', {name}) as room, 'A' as building",
        "enrolment": "concat('S', id % 10) as student, 'D' as degree",
    }
    for table, columns in rows.items():
        spark.sql(f"select {columns} from range(3000)").coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    return load_tables(spark, scratch, rows)


def test_a_scan_is_bounded_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(SCAN_BYTES_CONF)
    spark.conf.unset(SCAN_BYTES_CONF)
    bound_scans(spark)
    assert spark.conf.get(SCAN_BYTES_CONF) == SCAN_BYTES
    spark.conf.set(SCAN_BYTES_CONF, "5m")
    bound_scans(spark)
    assert spark.conf.get(SCAN_BYTES_CONF) == "5m"
    spark.conf.set(SCAN_BYTES_CONF, before)


def test_shuffle_parts_are_bounded_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(SHUFFLE_BYTES_CONF)
    spark.conf.unset(SHUFFLE_BYTES_CONF)
    bound_scans(spark)
    assert spark.conf.get(SHUFFLE_BYTES_CONF) == SCAN_BYTES
    spark.conf.set(SHUFFLE_BYTES_CONF, "5m")
    bound_scans(spark)
    assert spark.conf.get(SHUFFLE_BYTES_CONF) == "5m"
    spark.conf.set(SHUFFLE_BYTES_CONF, before)


def test_rooms_too_small_are_found_without_a_shuffle_of_lessons(large, small_broadcasts):
    found = queries.find_room_capacity_shortfall(large["lesson"], large["room"], large["enrolment"])
    assert not shuffled_lessons(found)
    assert [(r.seats, r.n_students) for r in found.collect()] == [(5, 10)]


def test_unknown_rooms_are_found_without_a_shuffle_of_lessons(spark, large, small_broadcasts):
    others = {n: spark.createDataFrame([], SCHEMAS[n]) for n in TIMETABLE if n not in large}
    found = audits.reference_violations(large | others).where("table_name = 'lesson'")
    assert not shuffled_lessons(found)
    assert [r.column_name for r in found.collect()] == ["room,building"]


def test_rows_by_hash_splits_a_table(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, n int")
    hashes = key_hashes(spark.createDataFrame([("a",), ("a",), ("z",)], "k string"), ["k"])
    assert sorted(r.n for r in rows_by_hash(rows, hashes, ["k"]).collect()) == [1, 4]
    assert sorted(r.n for r in rows_by_hash(rows, hashes, ["k"], asked=False).collect()) == [2, 3]


def test_dumps_are_compressed(spark, sf001):
    dumps.load_table_dumps(spark, sf001)
    files = glob.glob(re.sub("^file:", "", dumps.new_run_dir(spark, "table_dumps")).rsplit("/", 1)[0] + "/*/lesson/part-*")
    assert files and all(f.endswith(".gz") for f in files)


def test_rows_maybe_sharing_misses_no_shared_key(spark):
    rows = spark.sql("select cast(if(id < 50, id % 25, id) as string) as k, if(id = 99, null, 'x') as l, id from range(5000)")
    found = {r.id for r in rows_maybe_sharing(rows, ["k", "l"]).collect()}
    assert found >= set(range(50)) and len(found) < 60
    nulls = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, id int")
    assert sorted(r.id for r in rows_maybe_sharing(nulls, ["k"]).collect()) == [1, 2]


def test_only_lessons_that_share_their_place_are_joined(large, small_broadcasts):
    """Half of the 3,000 rooms hold their lesson twice, too many to broadcast."""
    lesson = large["lesson"].union(large["lesson"].where("course < '8'"))
    found = audits.double_booking_violations(lesson)
    assert found.count() == 2 * large["lesson"].where("course < '8'").count()
    assert not any("/lesson.parquet" in f for f in found.inputFiles())
    assert not shuffled_lessons(rows_maybe_sharing(lesson, ["room", "building", "day"]))


def test_keys_that_occur_once_are_not_shuffled(large):
    found = checks.repeated_key_violations(large["lesson"], "lesson", ["course", "degree", "day", "slot"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_construct_agg" in plan and found.count() == 0
