"""Declared schemas, keys and references of the timetable database.

Everything here is plain data so that checks and changes can be driven by it.
Column order is the declared order; key columns are listed in declared order
too, because violation row keys join them in that order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "teacher": _schema(("tax_code", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S)),
    "student": _schema(("tax_code", S), ("first_name", S), ("last_name", S), ("email", S), ("student_no", L)),
    "degree": _schema(("name", S), ("n_enrolled", I), ("head", S)),
    "enrolment": _schema(("student", S), ("degree", S)),
    "course": _schema(("name", S), ("degree", S), ("teacher", S)),
    "building": _schema(("name", S), ("address", S), ("phone", S), ("degree", S)),
    "room": _schema(("name", S), ("building", S), ("floor", I), ("seats", I)),
    "lesson": _schema(("course", S), ("degree", S), ("day", D), ("slot", S), ("room", S), ("building", S)),
    # change feed and request batches
    "enrolment_log": _schema(
        ("change_id", L), ("changed_at", TS), ("op", S), ("student", S), ("old_degree", S), ("new_degree", S)
    ),
    "student_intake": _schema(
        ("intake_id", L), ("submitted_at", TS), ("tax_code", S), ("first_name", S), ("last_name", S),
        ("email", S), ("student_no", S), ("degree", S),
    ),
    "transfers": _schema(
        ("request_id", L), ("requested_at", TS), ("student", S), ("from_degree", S), ("to_degree", S)
    ),
    "lesson_moves": _schema(
        ("move_id", L), ("requested_at", TS), ("course", S), ("degree", S), ("day", S), ("slot", S),
        ("new_room", S), ("new_building", S),
    ),
}

# The eight tables of the timetable, parents before children.
TIMETABLE = ("teacher", "student", "degree", "enrolment", "course", "building", "room", "lesson")

# Primary keys, in declared column order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "teacher": ("tax_code",),
    "student": ("tax_code",),
    "degree": ("name",),
    "enrolment": ("student", "degree"),
    "course": ("name", "degree"),
    "building": ("name",),
    "room": ("name", "building"),
    "lesson": ("course", "degree", "day", "slot"),
}

# Columns that may hold null; every other column of the eight tables is required.
NULLABLE: dict[str, tuple[str, ...]] = {"degree": ("head",), "building": ("degree",)}

# Values of columns that a batch leaves out altogether.
DEFAULTS: dict[str, dict[str, object]] = {"degree": {"n_enrolled": 0}}

# Single-column unique constraints besides the primary keys.
UNIQUE: dict[str, tuple[str, ...]] = {
    "teacher": ("email",),
    "student": ("email", "student_no"),
    "building": ("address", "phone"),
}

# Foreign keys: (child table, child columns, parent table, parent columns, on delete).
FOREIGN_KEYS: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...], str], ...] = (
    ("degree", ("head",), "teacher", ("tax_code",), "restrict"),
    ("enrolment", ("student",), "student", ("tax_code",), "cascade"),
    ("enrolment", ("degree",), "degree", ("name",), "cascade"),
    ("course", ("degree",), "degree", ("name",), "cascade"),
    ("course", ("teacher",), "teacher", ("tax_code",), "restrict"),
    ("building", ("degree",), "degree", ("name",), "set_null"),
    ("room", ("building",), "building", ("name",), "cascade"),
    ("lesson", ("course", "degree"), "course", ("name", "degree"), "restrict"),
    ("lesson", ("room", "building"), "room", ("name", "building"), "cascade"),
)


def required_columns(table: str) -> list[str]:
    nullable = NULLABLE.get(table, ())
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]
