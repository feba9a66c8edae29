"""Moving tables through text dumps: write them as text, load them typed, and reconcile every column."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.plans.changes import Change, Tables, publish_change
from ordo.session import new_run_dir
from ordo.sources.schemas import DEFAULTS, SCHEMAS, TIMETABLE
from ordo.sources.tables import conform_schema, load_tables

#: Columns that the dumps leave out; loading gives them their declared default.
NOT_DUMPED = {"degree": ("n_enrolled",)}


def to_text(table: DataFrame, leave_out: Collection[str] = ()) -> DataFrame:
    """Every row as one line: a JSON object of texts, which keeps null, the empty text and line breaks apart."""
    fields = [F.col(c).cast("string").alias(c) for c in table.columns if c not in leave_out]
    return table.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def from_text(lines: DataFrame, name: str, leave_out: Collection[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a dump of table ``name``, and the lines that are no record or hold a value of another type."""
    schema = SCHEMAS[name]
    texts = [f.name for f in schema.fields if f.name not in leave_out]
    raw = T.StructType([*(T.StructField(c, T.StringType()) for c in texts), T.StructField("_broken", T.StringType())])
    rows = lines.select("value", F.from_json("value", raw, {"columnNameOfCorruptRecord": "_broken"}).alias("r")).select("value", "r.*")
    misfit = reduce(lambda a, b: a | b, (F.col(c).isNotNull() & F.col(c).try_cast(schema[c].dataType).isNull() for c in texts), F.col("_broken").isNotNull())
    return conform_schema(rows.where(~misfit).select(*texts), schema, DEFAULTS.get(name)), rows.where(misfit).select(F.lit(name).alias("table_name"), F.col("value").alias("record"))


def profile_columns(tables: Tables) -> DataFrame:
    """Rows, nulls and distinct values of every column: ``table_name, column_name, n_rows, n_nulls, n_distinct``.

    Equal values are counted together first, so one aggregation serves all
    columns and a frequent value is combined before the shuffle.
    """
    parts, columns = [], []
    for name, df in tables.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns))
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(cells).alias("x")).select("table_name", "x.*", F.lit(1).alias("n")))
        columns += [(name, c, None, 0) for c in df.columns]
    every = next(iter(tables.values())).sparkSession.createDataFrame(columns, "table_name string, column_name string, v string, n int")
    values = reduce(DataFrame.union, parts, every).groupBy("table_name", "column_name", "v").agg(F.sum("n").alias("n"))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"), F.count("v").alias("n_distinct")
    )


def load_dumps(spark: SparkSession, paths: Mapping[str, str], leave_out: Mapping[str, Collection[str]] = NOT_DUMPED) -> Change:
    """Load the dump of each table; the result profiles the tables as written, and misfits go to ``quarantine``."""
    loaded = {name: from_text(spark.read.text(path), name, leave_out.get(name, ())) for name, path in paths.items()}
    return Change(
        {name: rows for name, (rows, _) in loaded.items()},
        lambda written: profile_columns({name: written[name] for name in paths}),
        {"quarantine": reduce(DataFrame.union, (bad for _, bad in loaded.values()))},
    )


def load_table_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Dump the timetable's tables as text, load the dumps, and count what every column holds."""
    out = new_run_dir(spark, "table_dumps")
    paths = {}
    for name, table in load_tables(spark, root, TIMETABLE).items():
        paths[name] = f"{out}/{name}"
        to_text(table, NOT_DUMPED.get(name, ())).write.mode("errorifexists").text(paths[name], compression="gzip")
    return publish_change(spark, "load_table_dumps", load_dumps(spark, paths))
