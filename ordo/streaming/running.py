"""Running aggregates over a file stream, kept current and restartable.

A streaming aggregation in update mode emits, per micro-batch, the new
running value of every key that batch touched. ``foreachBatch`` appends those
rows, tagged with the batch id, to an output folder. A batch replayed after a
failure carries the same batch id and the same values (the state store is
restored to the version before it), so a repeat appends identical rows: the
current result is, per key, the value of its latest batch, which makes the
sink idempotent without deleting anything. Progress and state live in the
checkpoint folder, so a restart resumes where the last committed batch ended.

Where keys are nearly as many as rows, such state would grow with the table.
``run_batch_stream`` keeps none: each batch appends what it adds, and
``added_up`` sums that per key, counting a repeated batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordo.session import bound_scans, bound_state
from ordo.sources.schemas import SCHEMAS

BATCH_COL = "batch_id"
#: A task that scans 16 MB may read millions of short rows; those that group them get a part of that each.
TASKS_PER_SCAN = 4


def read_table_stream(spark: SparkSession, root: str, table: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<table>.parquet`` and ``<root>/<arrival>/<table>.parquet``, each a file or a folder of files.

    New arrivals and new files in a folder are picked up by later runs.

    The declared schema is imposed, as a stream cannot infer one.
    """
    bound_scans(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The last letter as a pattern lets the path match nothing yet.
    return reader.parquet(f"{root.rstrip('/')}/{{,*/}}{table}.parque[t]")


def append_batches(out_dir: str):
    """A ``foreachBatch`` function appending each batch's updated rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast(T.LongType())).write.mode("append").parquet(out_dir)

    return write


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, name: str | None) -> None:
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_update_stream(updates: DataFrame, out_dir: str, checkpoint_dir: str, *, name: str | None = None) -> None:
    """Run an update-mode aggregation over all data available now, then stop.

    Called again with the same folders it resumes from the checkpoint and
    processes only what arrived since.
    """
    bound_state(updates.sparkSession)
    _run(updates, append_batches(out_dir), checkpoint_dir, name)


def run_batch_stream(stream: DataFrame, summary: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str, *, name: str | None = None) -> None:
    """Append the ``summary`` of each batch that is available now, then stop; resumes as ``run_update_stream`` does.

    ``stream`` has no aggregation of its own. A batch always holds the same
    files, so ``summary`` must depend on its rows only.
    """
    append = append_batches(out_dir)
    _run(stream, lambda batch, batch_id: append(summary(batch), batch_id), checkpoint_dir, name)


def spread(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deal rows by ``key`` to tasks that get no more of them when the table grows.

    Aggregations on ``key`` then need no other shuffle. Rows are not combined
    before it, which would only take memory where few of them share a key.
    """
    return rows.repartition(TASKS_PER_SCAN * rows.rdd.getNumPartitions(), *key)


def _written(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The rows of all batches; None before the first one has written anything."""
    try:
        return spark.read.parquet(out_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_values(spark: SparkSession, out_dir: str, key: Sequence[str], values: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current value of every key: the row of its latest batch.

    Before the first batch has written anything the result is empty, with the
    given schema.
    """
    key, values = list(key), list(values)
    rows = _written(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def added_up(spark: SparkSession, out_dir: str, key: Sequence[str], value: str, schema: T.StructType) -> DataFrame:
    """The sum of ``value`` over all batches for every key; empty, with the given schema, before the first batch."""
    rows = _written(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], schema)
    once = spread(rows, key).groupBy(*key, BATCH_COL).agg(F.max(value).alias(value))  # a repeated batch wrote the same again
    return once.groupBy(*key).agg(F.sum(value).alias(value))
