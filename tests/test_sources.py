"""Typing batches to a declared schema and publishing table sets (values made up for the test)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from ordo.sources.schemas import SCHEMAS
from ordo.sources.tables import conform_schema, load_rows, publish_tables, read_published


def test_conform_schema_defaults_only_omitted_columns(spark):
    batch = spark.createDataFrame([("Chimica", None), ("Fisica", "BRNTTV71C52Z404K")], "name string, head string")
    out = conform_schema(batch, SCHEMAS["degree"], {"n_enrolled": 0})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in SCHEMAS["degree"]]
    assert [tuple(r) for r in out.orderBy("name").collect()] == [("Chimica", 0, None), ("Fisica", 0, "BRNTTV71C52Z404K")]


def test_conform_schema_turns_bad_values_into_nulls(spark):
    batch = spark.createDataFrame([("Aula 1", "E", "-1", "x12")], "name string, building string, floor string, seats string")
    row = conform_schema(batch, SCHEMAS["room"]).first()
    assert (row["floor"], row["seats"]) == (-1, None)


def test_load_rows_by_position_or_name(spark):
    df = load_rows(spark, "room", [("Aula 1", "E", 0, 10), {"name": "Aula 2", "building": "E", "seats": 5}])
    assert [tuple(r) for r in df.collect()] == [("Aula 1", "E", 0, 10), ("Aula 2", "E", None, 5)]


def test_published_set_is_readable_only_with_its_manifest(spark, scratch):
    tables = {"a": spark.range(3), "b": spark.range(2).withColumnRenamed("id", "x")}
    out = os.path.join(scratch, "set")
    paths = publish_tables(spark, tables, out, {"total": lambda w: w["a"].unionByName(w["b"].withColumnRenamed("x", "id"))})
    assert set(paths) == {"a", "b", "total"}
    back = read_published(spark, out)
    assert back["total"].count() == 5
    with pytest.raises(Exception):
        read_published(spark, os.path.join(scratch, "never-written"))


def test_declared_schemas_read_the_tables(spark, sf001):
    from ordo.sources.tables import scan_table

    for name, schema in SCHEMAS.items():
        df = scan_table(spark, sf001, name)
        assert df.schema == schema and isinstance(df.schema, T.StructType)
        df.limit(1).collect()
