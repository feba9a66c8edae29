"""Streams: a stopped and restarted run gives what one uninterrupted run gives, and what the batch jobs give."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, sql_rows
from ordo.operators.changes import signed_deltas
from ordo.plans import audits
from ordo.plans.reference_sql import STREAM_ENROLMENT_COUNTS, STREAM_STUDENT_INTAKE
from ordo.streaming import jobs
from ordo.streaming.running import added_up, append_batches


def split_table(src_root: str, table: str, dest: str, parts: int) -> list[str]:
    """Copy one table into ``parts`` arrival folders, each holding a slice of its rows in order."""
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    folders = []
    for i in range(parts):
        folder = os.path.join(dest, f"arrival-{i:03d}")
        os.makedirs(folder)
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"{table}.parquet"))
        folders.append(folder)
    return folders


def stage(folders, upto: int, feed: str) -> None:
    """Make the first ``upto`` arrival folders visible in ``feed`` (links, so nothing is copied twice)."""
    for f in folders[:upto]:
        target = os.path.join(feed, os.path.basename(f))
        if not os.path.exists(target):
            os.symlink(f, target)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts,first", [(4, 1), (5, 3)])
def test_enrolment_counts_survive_restart(spark, sf001, scratch, parts, first):
    folders = split_table(sf001, "enrolment_log", os.path.join(scratch, "src"), parts)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stage(folders, first, feed)
    jobs.enrolment_counts_stream(spark, feed, out, ckpt, max_files_per_trigger=1)
    stage(folders, parts, feed)  # the rest arrives while the job is down
    restarted = jobs.enrolment_counts_stream(spark, feed, out, ckpt, max_files_per_trigger=1)

    whole = os.path.join(scratch, "whole")
    once = jobs.enrolment_counts_stream(spark, feed, whole + "/out", whole + "/ckpt")
    assert rows(restarted) == rows(once)
    want = sql_rows(duck(sf001), STREAM_ENROLMENT_COUNTS)
    assert diff(restarted.collect(), want) == ([], [])


def test_enrolment_counts_equal_batch_deltas(spark, sf001, scratch):
    log = spark.read.parquet(os.path.join(sf001, "enrolment_log.parquet"))
    batch = signed_deltas(log.dropDuplicates(["change_id"])).groupBy("degree").agg(F.sum("delta").cast("bigint").alias("delta"))
    streamed = jobs.enrolment_counts_stream(spark, sf001, scratch + "/out", scratch + "/ckpt")
    assert rows(streamed) == rows(batch)


def test_double_bookings_stream_equals_batch_after_restart(spark, sf001, scratch):
    folders = split_table(sf001, "lesson", os.path.join(scratch, "src"), 3)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    stage(folders, 1, feed)
    jobs.double_bookings_stream(spark, feed, scratch + "/out", scratch + "/ckpt")
    stage(folders, 3, feed)
    got = jobs.double_bookings_stream(spark, feed, scratch + "/out", scratch + "/ckpt", max_files_per_trigger=1)
    batch = audits.find_double_bookings(spark.read.parquet(os.path.join(sf001, "lesson.parquet")))
    assert rows(got) == rows(batch)


def test_double_bookings_keep_no_state(spark, sf001, scratch):
    """Nearly every lesson has its own place, so state would grow with the lessons."""
    assert jobs.double_bookings_stream(spark, sf001, scratch + "/out", scratch + "/ckpt").count() > 0
    assert os.listdir(scratch + "/ckpt/commits") and not os.path.exists(scratch + "/ckpt/state")


def test_enrolment_state_is_kept_on_disk(spark, sf001, scratch):
    jobs.enrolment_counts_stream(spark, sf001, scratch + "/out", scratch + "/ckpt")
    state = [f for _, _, files in os.walk(scratch + "/ckpt/state") for f in files]
    assert any(f.endswith((".zip", ".changelog")) for f in state) and not any(f.endswith(".delta") for f in state)


def test_a_repeated_batch_counts_once(spark, scratch):
    batches = [spark.sql(f"select 'A' as k, cast({n} as bigint) as n") for n in (2, 3)]
    append = append_batches(scratch + "/out")
    for i in (0, 1, 1):
        append(batches[i], i)
    assert rows(added_up(spark, scratch + "/out", ["k"], "n", batches[0].schema)) == [("A", 5)]


def test_intake_stream_neither_loses_nor_repeats(spark, sf001, scratch):
    folders = split_table(sf001, "student_intake", os.path.join(scratch, "src"), 3)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    stage(folders, 2, feed)
    jobs.student_intake_stream(spark, feed, scratch + "/out", scratch + "/ckpt")
    stage(folders, 3, feed)
    got = jobs.student_intake_stream(spark, feed, scratch + "/out", scratch + "/ckpt")
    ids = [r[0] for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert diff(got.collect(), sql_rows(duck(sf001), STREAM_STUDENT_INTAKE)) == ([], [])


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for table in ("lesson", "enrolment_log", "student_intake"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    for job in (jobs.stream_double_bookings, jobs.stream_enrolment_counts, jobs.stream_student_intake):
        got = rows(job(spark, scratch))
        assert got and got == rows(job(spark, sf001))


def test_intake_stream_without_refusals_has_an_empty_quarantine(spark, sf001, scratch):
    intake = jobs.judge_intake(spark.read.parquet(os.path.join(sf001, "student_intake.parquet"))).where("valid").drop("valid", "rules")
    intake.write.parquet(os.path.join(scratch, "student_intake.parquet"))
    got = jobs.student_intake_stream(spark, scratch, scratch + "/out", scratch + "/ckpt")
    assert got.count() == intake.count() and got.where("not valid").count() == 0
