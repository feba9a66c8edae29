"""Reading, building, conforming and publishing tables.

A database is a mapping of table name to DataFrame. Tables live as Parquet at
``<root>/<name>.parquet``; changed tables are written into a new folder and a
set of tables becomes visible only once its manifest is written last.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.session import bound_scans, checkpoint_root
from ordo.sources.schemas import SCHEMAS

MANIFEST = "_manifest"
#: With this setting, Spark drops a query's shuffle files when the query ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_writes_lock = threading.Lock()
_writes: dict[str, object] = {"running": 0, "before": None}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, *, declared: bool = True, alias: str | None = None) -> DataFrame:
    """Read one table; with ``declared`` the declared schema is imposed instead of inferred."""
    bound_scans(spark)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.alias(alias) if alias else df


def load_tables(spark: SparkSession, root: str, names: Iterable[str], *, declared: bool = True) -> dict[str, DataFrame]:
    return {n: scan_table(spark, root, n, declared=declared) for n in names}


def load_rows(spark: SparkSession, table: str, rows: Sequence[Sequence | Mapping]) -> DataFrame:
    """A small batch of literal rows typed by the table's declared schema (by position or by name)."""
    schema = SCHEMAS[table]
    fixed = []
    for r in rows:
        if isinstance(r, Mapping):
            fixed.append(tuple(r.get(f.name) for f in schema.fields))
        else:
            fixed.append(tuple(r))
    return spark.createDataFrame(fixed, schema)


def conform_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Type a batch to ``schema``.

    A column absent from the batch takes its default (or null); a column that is
    present keeps its values, an explicit null included. Values that do not
    convert become null through ``try_cast`` so that a check reports them
    instead of the job failing.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Hold ``FREE_SHUFFLES`` while tables are written, and restore the session's own value after the last write."""
    with _writes_lock:
        if not _writes["running"]:
            _writes["before"] = spark.conf.get(FREE_SHUFFLES, None)
            spark.conf.set(FREE_SHUFFLES, "true")
        _writes["running"] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _writes["running"] -= 1
            if not _writes["running"]:
                spark.conf.unset(FREE_SHUFFLES) if _writes["before"] is None else spark.conf.set(FREE_SHUFFLES, _writes["before"])


def write_table(df: DataFrame, path: str) -> str:
    """Write one table to a new folder; never overwrites an existing one.

    The shuffle files behind it go as soon as it is written, so a job of many
    steps needs disk for its largest step, not for all of them.
    """
    with _freed_shuffles(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, str]:
    """Write independent tables under ``out_dir``, several Spark jobs at a time.

    Each table is its own job; submitting them from a few driver threads lets
    the scheduler fill the cluster when single tables are small. Any failure
    is raised after all submitted writes finish.
    """
    out_dir = out_dir.rstrip("/")
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        return {name: write_table(df, f"{out_dir}/{name}") for name, df in items}
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        futures = {name: pool.submit(write_table, df, f"{out_dir}/{name}") for name, df in items}
        return {name: f.result() for name, f in futures.items()}


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it from there, which cuts the lineage behind it.

    Unlike ``DataFrame.checkpoint``, which stores whole rows as they are in
    memory, this stores compressed columns, and later steps read only those
    that they need.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, f"{checkpoint_root(spark)}/ordo-steps/{uuid.uuid4().hex}"))


def checkpoint_tables(tables: Mapping[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
    """Checkpoint independent tables (``checkpoint_table``), several at a time."""
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        return {name: checkpoint_table(df) for name, df in items}
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        futures = {name: pool.submit(checkpoint_table, df) for name, df in items}
        return {name: f.result() for name, f in futures.items()}


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    derived: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]] | None = None,
) -> dict[str, str]:
    """Write every table under ``out_dir``, then the outputs derived from them, then the manifest.

    ``derived`` outputs (rechecks, summaries) are computed from the tables as
    written and read back, so their lineage starts at the written files and
    nothing is computed twice. Readers take a set only when ``_manifest``
    exists, so a failure part way leaves nothing published: the tables appear
    together or not at all.
    """
    out_dir = out_dir.rstrip("/")
    paths = write_tables(tables, out_dir)
    if derived:
        written = {name: spark.read.parquet(path) for name, path in paths.items()}
        paths.update(write_tables({name: make(written) for name, make in derived.items()}, out_dir))
    manifest = spark.createDataFrame(sorted(paths.items()), "table_name string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/{MANIFEST}")
    return paths


def read_published(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read back a published set; fails when the set was never completed."""
    out_dir = out_dir.rstrip("/")
    rows = spark.read.json(f"{out_dir}/{MANIFEST}").collect()
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in rows}
