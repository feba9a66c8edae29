"""Jobs of many steps need disk for one step at a time: what a step shuffled goes once its table is written."""

from __future__ import annotations

import os
import time

import pytest
from ordo.sources.tables import FREE_SHUFFLES, checkpoint_table


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_checkpoint_reads_only_the_columns_in_use(spark):
    had = spark.conf.get(FREE_SHUFFLES)
    df = checkpoint_table(spark.range(10).selectExpr("id", "cast(id as string) as name"))
    assert df.where("name = '7'").select("id").collect() == [(7,)]
    assert "ReadSchema: struct<id:bigint>" in df.select("id")._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(FREE_SHUFFLES) == had
