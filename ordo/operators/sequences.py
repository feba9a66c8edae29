"""Running totals over ordered events, computed in parallel even for a key holding most events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same ``key`` up to this one in ``order``.

    A window partitioned by ``key`` alone would put every row of a hot key in
    one task. Instead rows are range-partitioned by (key, order), so a hot key
    spans many partitions in order; running sums are taken inside each
    (partition, key), and each piece adds the totals of the pieces before it,
    found from a small table of per-(partition, key) totals. ``order`` must
    give a total order within a key. The partitioned rows are checkpointed so
    the partition ids stay fixed if work is recomputed.
    """
    order = list(order)
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    n = partitions or (int(configured) if configured.isdigit() else 200)
    ranged = df.repartitionByRange(n, key, *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_piece", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(inside))
    totals = ranged.groupBy("_piece", key).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    return local.join(offsets, ["_piece", key], "inner").withColumn(name, F.col("_offset") + F.col("_local")).drop("_piece", "_local", "_offset")
