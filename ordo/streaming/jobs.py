"""Continuous versions of enrolment counting, double-booking detection and intake validation.

Each job reads its table as a file stream, keeps progress in a checkpoint
folder and writes to an output folder, so stopping and starting it again
gives the same final result as one uninterrupted run. The ``*_stream``
functions take explicit folders (what a deployment calls); the jobs named
like the queries run one pass over all available data in a new run folder and
return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.functions import formats
from ordo.operators.changes import signed_deltas
from ordo.operators.checks import any_rule_fails, failing_rules, value_rule
from ordo.plans import catalog
from ordo.session import new_run_dir
from ordo.streaming.running import added_up, latest_values, read_table_stream, run_batch_stream, run_update_stream, spread

DELTA_SCHEMA = T.StructType([T.StructField("degree", T.StringType()), T.StructField("delta", T.LongType())])
BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("room", T.StringType()), T.StructField("building", T.StringType()), T.StructField("day", T.DateType()),
        T.StructField("slot", T.StringType()), T.StructField("n_lessons", T.LongType()),
    ]
)


# ---------------------------------------------------------------- enrolment counts

def enrolment_delta_updates(log: DataFrame) -> DataFrame:
    """Running per-degree delta of an enrolment change stream.

    A change_id counts once even when its copy arrives in a later batch: the
    stream keeps every change_id seen in its state. There is no watermark, so
    late changes are counted, never dropped.
    """
    once = log.dropDuplicates(["change_id"])
    return signed_deltas(once).groupBy("degree").agg(F.sum("delta").cast("bigint").alias("delta"))


def enrolment_counts_stream(spark: SparkSession, source_root: str, out_dir: str, checkpoint_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_table_stream(spark, source_root, "enrolment_log", max_files_per_trigger=max_files_per_trigger)
    run_update_stream(enrolment_delta_updates(stream), out_dir, checkpoint_dir)
    return latest_values(spark, out_dir, ["degree"], ["delta"], DELTA_SCHEMA)


def stream_enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_enrolment_counts")
    return enrolment_counts_stream(spark, root, f"{run}/updates", f"{run}/checkpoint")


# ---------------------------------------------------------------- double bookings

PLACE = ["room", "building", "day", "slot"]


def count_bookings(lesson: DataFrame) -> DataFrame:
    """Number of lessons per room, day and case-folded slot."""
    return spread(lesson.select("room", "building", "day", F.lower("slot").alias("slot")), PLACE).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_lessons"))


def double_bookings_stream(spark: SparkSession, source_root: str, out_dir: str, checkpoint_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rooms booked twice in all lessons that have arrived.

    Nearly every lesson has a place of its own. Counts are therefore kept in
    ``out_dir``, batch by batch, and not in streaming state, which would hold
    every place in memory.
    """
    stream = read_table_stream(spark, source_root, "lesson", max_files_per_trigger=max_files_per_trigger)
    run_batch_stream(stream, count_bookings, out_dir, checkpoint_dir)
    return added_up(spark, out_dir, PLACE, "n_lessons", BOOKING_SCHEMA).where(F.col("n_lessons") >= 2)


def stream_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_double_bookings")
    return double_bookings_stream(spark, root, f"{run}/updates", f"{run}/checkpoint")


# ---------------------------------------------------------------- intake validation

INTAKE_REQUIRED = ("tax_code", "first_name", "last_name", "email", "student_no", "degree")


def intake_rules():
    rules = [value_rule("missing_value", c, lambda v: F.lit(True), "is missing", null_passes=False) for c in INTAKE_REQUIRED]
    rules += catalog.rules_for("student", ["tax_code", "email", "person_name"])
    rules.append(value_rule("student_no_format", "student_no", formats.is_digits, "is not only digits"))
    return rules


def judge_intake(intake: DataFrame) -> DataFrame:
    """Intake rows with ``rules`` (broken row rules) and ``valid``; rules across rows play no part."""
    rules = intake_rules()
    valid = ~any_rule_fails(rules)
    return intake.withColumn("valid", valid).withColumn("rules", F.when(~valid, failing_rules(rules)).otherwise(F.array().cast("array<string>")))


def student_intake_stream(spark: SparkSession, source_root: str, out_dir: str, checkpoint_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass valid intake rows on and quarantine the rest, each through an exactly-once file sink.

    The file sink commits each batch in its own log, so readers see every row
    once across restarts.
    """
    judged = judge_intake(read_table_stream(spark, source_root, "student_intake", max_files_per_trigger=max_files_per_trigger))
    outputs = {"valid": judged.where("valid").drop("rules", "valid"), "quarantine": judged.where(~F.col("valid")).drop("valid")}
    for name, df in outputs.items():
        q = (
            df.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    written = spark.read.schema("intake_id bigint")  # an output without rows has no file to take it from
    valid = written.parquet(f"{out_dir}/valid").select("intake_id", F.lit(True).alias("valid"))
    bad = written.parquet(f"{out_dir}/quarantine").select("intake_id", F.lit(False).alias("valid"))
    return valid.unionByName(bad)


def stream_student_intake(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_student_intake")
    return student_intake_stream(spark, root, f"{run}/out", f"{run}/checkpoint")
