"""Value formats on hand-picked values, edge cases included (all values made up for the test)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordo.functions import formats
from ordo.functions.scalar import address_parts, parse_day, row_key, slot_interval
from ordo.sources.schemas import SCHEMAS


def judge(spark, check, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(check(F.col("v"))).collect()]


def test_tax_codes(spark):
    values = ["RSSMRA80A01H501U", "rssmra80a01h501u", "RSSMRA80F01H501U", "RSSMRA80A01H501U\n", "RSSMRA80A01H501", "MÜLMRT63P24H038P", None]
    assert judge(spark, formats.is_tax_code, values) == [True, False, False, False, False, False, None]


def test_emails(spark):
    long_local = "a" * 95 + "@b.it"
    values = ["m.rossi@uni.example", "m rossi@uni.example", "m.rossi@uni", "m.rossi@uni.example\n", long_local + "x", "ł.nobili@uni.test"]
    assert judge(spark, formats.is_email, values) == [True, False, False, False, False, False]


def test_phones(spark):
    values = ["0817681111", "+390817681111", "390817681111", "081 7681111", "081768111", "+39081768111a"]
    assert judge(spark, formats.is_phone, values) == [True, True, True, False, False, False]


def test_addresses(spark):
    values = [
        "Via Claudio 21, 80125",
        "via roma 1, 2, piano -1",
        "VIALE dei Tigli 4, 9, Piano 3",
        "Strada Lunga 5, 100",
        "Via Roma 1 2",
        "Via Roma, 12 ",
        "Via Roma, 12\n",
        "Via Roma, 12, piano -2",
    ]
    assert judge(spark, formats.is_address, values) == [True, True, True, False, False, False, False, False]


def test_address_parts_take_longest_street(spark):
    df = spark.createDataFrame([("Via Claudio 21, 80125",), ("Via Lunga 005, 100, Piano 3",)], "a string")
    rows = df.select(address_parts("a").alias("p")).select("p.*").collect()
    assert [tuple(r) for r in rows] == [("Via", "Claudio 21", "80125", None), ("Via", "Lunga 005", "100", "3")]


def test_person_names(spark):
    values = ["Łucja", "José", "Ÿves", "D'Angelo", "Anna-Maria", "A", " Anna", "Anna Maria", "Zoë 2", "x" * 51]
    assert judge(spark, formats.is_person_name, values) == [False, True, True, False, False, False, False, True, True, False]


def test_slots_fold_case_but_do_not_trim(spark):
    values = ["prima", "Prima", "QUARTA", "prima ", "quinta"]
    assert judge(spark, formats.is_slot, values) == [True, True, True, False, False]


def test_parse_day(spark):
    values = ["2026-3-8", "2026-03-08", "2026-02-30", "2026/03/08", "domani", "20261-1-1", "2026-3-8 "]
    got = judge(spark, parse_day, values)
    assert got == [datetime.date(2026, 3, 8), datetime.date(2026, 3, 8), None, None, None, None, None]


def test_slot_interval(spark):
    df = spark.createDataFrame([(datetime.date(2026, 1, 5), "Terza"), (datetime.date(2026, 1, 5), "quinta")], "day date, slot string")
    start, end = slot_interval("day", "slot")
    rows = df.select(start, end).collect()
    assert tuple(rows[0]) == (datetime.datetime(2026, 1, 5, 13), datetime.datetime(2026, 1, 5, 15))
    assert tuple(rows[1]) == (None, None)


def test_row_key_uses_declared_order_and_empty_for_null(spark):
    df = spark.createDataFrame([("Analisi", None, datetime.date(2026, 1, 5), "prima", "Aula 1", "E1")], SCHEMAS["lesson"])
    assert df.select(row_key(["course", "degree", "day", "slot"], SCHEMAS["lesson"])).first()[0] == "Analisi||2026-01-05|prima"


@pytest.mark.parametrize("n,ok", [(100, True), (101, False)])
def test_name_length_counts_code_points(spark, n, ok):
    assert judge(spark, formats.within_length, ["é" * n]) == [ok]
