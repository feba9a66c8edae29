"""Scalar column functions: case folding, strict day parsing, slot times, address parts, row keys."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.functions import formats


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Lower-case form used where a value is compared ignoring case."""
    return F.lower(_col(c))


def matches_ci(c: str | Column, pattern: str) -> Column:
    """Unanchored, Unicode case-insensitive regular-expression match."""
    return _col(c).rlike("(?iu)" + pattern)


def parse_day(c: str | Column) -> Column:
    """Text 'y-m-d' (four-digit year, one- or two-digit month and day) to a date.

    Null when the text has another shape or names no calendar day
    ('2026-02-30'); never raises, so bad input is reported, not thrown.
    """
    v = _col(c)
    return F.when(v.rlike(formats.DAY_TEXT_PATTERN), F.try_to_date(v, "y-M-d"))


def slot_start_hour(slot: str | Column) -> Column:
    s = fold_case(slot)
    expr = None
    for name, start, _ in formats.SLOTS:
        expr = F.when(s == name, F.lit(start)) if expr is None else expr.when(s == name, F.lit(start))
    return expr


def slot_end_hour(slot: str | Column) -> Column:
    s = fold_case(slot)
    expr = None
    for name, _, end in formats.SLOTS:
        expr = F.when(s == name, F.lit(end)) if expr is None else expr.when(s == name, F.lit(end))
    return expr


def at_hour(day: str | Column, hour: Column) -> Column:
    """Local time without time zone: ``day`` at ``hour``:00."""
    return _col(day).cast(T.TimestampNTZType()) + F.make_dt_interval(F.lit(0), hour, F.lit(0), F.lit(0))


def slot_interval(day: str | Column, slot: str | Column) -> tuple[Column, Column]:
    """Start and end of a named slot on a day; null for an unknown slot."""
    return at_hour(day, slot_start_hour(slot)), at_hour(day, slot_end_hour(slot))


def address_parts(c: str | Column) -> Column:
    """Street type, street, number and optional floor of a valid address, as written.

    The street takes the longest text that lets the rest match (a greedy
    group); the floor is null when absent.
    """
    v = _col(c)
    pat = formats.ADDRESS_PATTERN
    floor = F.regexp_extract(v, pat, 5)
    return F.struct(
        F.regexp_extract(v, pat, 1).alias("street_type"),
        F.regexp_extract(v, pat, 2).alias("street"),
        F.regexp_extract(v, pat, 3).alias("number"),
        F.when(floor != "", floor).alias("floor"),
    )


def key_text(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """One key part as text: dates as yyyy-MM-dd, null as the empty string."""
    v = _col(c)
    if isinstance(data_type, T.DateType):
        v = F.date_format(v, "yyyy-MM-dd")
    else:
        v = v.cast(T.StringType())
    return F.coalesce(v, F.lit(""))


def row_key(cols: Sequence[str], schema: T.StructType | None = None) -> Column:
    """A row's key columns joined by '|' in declared order."""
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    return _row_key(tuple((c, isinstance(types.get(c), T.DateType)) for c in cols))


@functools.cache
def _row_key(parts: tuple[tuple[str, bool], ...]) -> Column:
    return F.concat_ws("|", *[key_text(c, T.DateType() if is_date else None) for c, is_date in parts])


def violation_message(template: str, *cols: str | Column) -> Column:
    """A message naming the offending values; nulls print as 'null'."""
    return F.format_string(template, *[F.coalesce(_col(c).cast(T.StringType()), F.lit("null")) for c in cols])
