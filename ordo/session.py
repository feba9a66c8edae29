"""Session helpers: where a job may write its outputs and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ordo.output.dir"
SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_BYTES = "16m"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def bound_scans(spark: SparkSession) -> None:
    """Let one task read at most 16 MB of files or of joined shuffle parts, unless the session names limits of its own.

    Timetable rows compress to a few bytes each. Spark's usual 128 MB hold over
    20 million of them, and a task that groups them before the shuffle keeps
    most of their keys in memory.
    """
    for name in (SCAN_BYTES_CONF, SHUFFLE_BYTES_CONF):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, SCAN_BYTES)


def bound_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on disk, with at most 500 MB of an executor's memory, unless the session names a state store.

    Spark's usual store holds every key in the heap. Streams that were begun with it go on with it.
    """
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "500")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the directory set
    on the SparkContext); the library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Base folder for published tables: ``ordo.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/ordo-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite a folder."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
