"""Run one job from the command line.

    python -m ordo audit_timetable /data/timetable --show 20
    python -m ordo delete_degrees /data/timetable --output /shared/ordo-runs
    python -m ordo --list

The job reads the tables under the given folder; changing jobs publish their
run folder under ``--output`` (``ordo.output.dir``) or the session's
checkpoint folder. With ``--write`` the result is also written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from ordo.plans import audits, changes, dumps, exams, history, orders, planning, profiling, queries, repairs
from ordo.streaming import jobs as streams

MODULES = (audits, queries, planning, exams, profiling, changes, history, repairs, dumps, orders, streams)

JOB_NAMES = (
    "check_not_null", "check_tax_codes", "check_emails", "check_phones", "check_min_values", "check_addresses",
    "check_slots", "check_person_names", "check_name_lengths", "check_primary_keys", "check_unique_values",
    "dangling_references", "double_bookings", "lessons_outside_degree_buildings", "student_teacher_overlap",
    "students_without_enrolment", "missing_required_children", "heads_not_teaching", "stale_enrolment_counts",
    "audit_timetable", "degree_profile", "course_student_counts", "rooms_per_building", "teacher_student_reach",
    "teachers_by_head", "courses_with_most_rooms", "courses_covering_rooms", "students_reached_by_teacher",
    "course_pairs_same_rooms", "course_room_sets", "room_set_classes", "approx_rooms_per_course", "lesson_intervals",
    "building_address_parts", "student_contact_changes", "unparseable_move_days", "teacher_double_bookings",
    "room_capacity_shortfall", "degree_count_history", "enrol_new_students", "transfer_students", "add_building_with_room",
    "add_degree_with_course", "remove_room", "reassign_lesson_rooms", "delete_buildings", "delete_degrees",
    "delete_teachers_restricted", "rename_degree", "rekey_students", "remove_orphan_students",
    "maintain_enrolment_counts", "apply_enrolment_log", "ingest_timetable", "nightly_change_batch",
    "stream_enrolment_counts", "stream_double_bookings", "stream_student_intake", "parts_most_suppliers",
    "order_pairs_same_suppliers", "customers_covering_priorities", "suppliers_with_two_part_names",
    "lineitem_key_repeats", "orders_without_lines", "line_nation_mismatch", "supplier_day_clashes",
    "weekly_calendar", "degree_room_supply", "roll_timetable_forward", "courses_never_held", "load_table_dumps",
    "enrolment_periods", "nightly_change_set", "consistent_timetable", "resolve_room_conflicts",
    "insert_enrolments", "audit_after_changes", "exam_days", "find_candidate_keys", "find_references",
    "similar_room_sets", "student_twins",
)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}; see --list")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordo", description="Run one ordo job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="base folder for published run folders (ordo.output.dir)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--write", help="also write the result to this new Parquet folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOB_NAMES))
        return 0
    if not args.job or not args.root:
        parser.error("a job and a root folder are required")
    fn = find_job(args.job)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ordo-{args.job}").getOrCreate()
    if args.output:
        spark.conf.set("ordo.output.dir", args.output)
    result = fn(spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
