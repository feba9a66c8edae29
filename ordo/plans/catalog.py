"""The timetable's row rules, grouped by family, as plain data.

Each family maps a table to its ``RowRule`` list. Checks, the audit and the
ingest quarantine all draw on these same lists, so a rule is stated once.
"""

from __future__ import annotations

import functools

from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.operators.checks import RowRule, key_null_rule, value_rule
from ordo.sources.schemas import PRIMARY_KEYS, TIMETABLE, required_columns


def _not_null() -> dict[str, list[RowRule]]:
    return {
        t: [value_rule("not_null", c, lambda v: F.lit(True), "is missing", null_passes=False) for c in required_columns(t)]
        for t in TIMETABLE
    }


def _tax_codes() -> dict[str, list[RowRule]]:
    cols = {"teacher": ["tax_code"], "student": ["tax_code"], "degree": ["head"], "enrolment": ["student"], "course": ["teacher"]}
    return {t: [value_rule("tax_code", c, formats.is_tax_code, "is not a tax code") for c in cs] for t, cs in cols.items()}


def _emails() -> dict[str, list[RowRule]]:
    return {t: [value_rule("email", "email", formats.is_email, "is not a valid email")] for t in ("teacher", "student")}


def _phones() -> dict[str, list[RowRule]]:
    return {t: [value_rule("phone", "phone", formats.is_phone, "is not a phone number")] for t in ("teacher", "building")}


def _min_values() -> dict[str, list[RowRule]]:
    return {
        "student": [value_rule("student_no_min", "student_no", lambda v: formats.at_least(v, 0), "is below 0")],
        "room": [
            value_rule("floor_min", "floor", lambda v: formats.at_least(v, -1), "is below -1"),
            value_rule("seats_min", "seats", lambda v: formats.at_least(v, 0, strict=True), "is not above 0"),
        ],
        "degree": [value_rule("count_min", "n_enrolled", lambda v: formats.at_least(v, 0), "is below 0")],
    }


def _addresses() -> dict[str, list[RowRule]]:
    return {"building": [value_rule("address", "address", formats.is_address, "is not a valid address")]}


def _slots() -> dict[str, list[RowRule]]:
    return {"lesson": [value_rule("slot", "slot", formats.is_slot, "is not a slot name")]}


def _person_names() -> dict[str, list[RowRule]]:
    return {
        t: [value_rule("person_name", c, formats.is_person_name, "is not a valid name") for c in ("first_name", "last_name")]
        for t in ("teacher", "student")
    }


def _name_lengths() -> dict[str, list[RowRule]]:
    cols = {
        "degree": ["name"],
        "course": ["name", "degree"],
        "building": ["name", "degree"],
        "room": ["name", "building"],
        "enrolment": ["degree"],
        "lesson": ["course", "degree", "room", "building"],
    }
    return {
        t: [value_rule("max_length", c, formats.within_length, f"is longer than {formats.NAME_MAX_LENGTH} characters") for c in cs]
        for t, cs in cols.items()
    }


def _key_nulls() -> dict[str, list[RowRule]]:
    return {t: [key_null_rule(PRIMARY_KEYS[t])] for t in TIMETABLE}


FAMILIES = {
    "not_null": _not_null,
    "tax_code": _tax_codes,
    "email": _emails,
    "phone": _phones,
    "min_values": _min_values,
    "address": _addresses,
    "slot": _slots,
    "person_name": _person_names,
    "max_length": _name_lengths,
    "pk_null": _key_nulls,
}

# Families whose violations quarantine a row on ingest; key rules only report.
QUARANTINE_FAMILIES = (
    "not_null", "tax_code", "email", "phone", "min_values", "address", "slot", "person_name", "max_length",
)


@functools.cache
def family(name: str) -> dict[str, list[RowRule]]:
    """The rules of one family, built once per process."""
    return FAMILIES[name]()


def rules_for(table: str, families) -> list[RowRule]:
    out: list[RowRule] = []
    for fam in families:
        out.extend(family(fam).get(table, []))
    return out


def tables_of(families) -> list[str]:
    return [t for t in TIMETABLE if rules_for(t, families)]
