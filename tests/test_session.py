"""Checkpoint helpers leave the session as they found it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from graphloom.session import (
    cut_lineage, cut_lineage_observed, ensure_checkpoint_dir, materialize)


def test_checkpoint_restores_adaptive_setting(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    cut_lineage(spark.range(10))
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    failing = spark.range(3).select(
        F.assert_true(F.col("id") < 0).alias("never"))
    with pytest.raises(Exception):
        cut_lineage(failing)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before


def test_observed_metrics_come_with_the_checkpoint(spark):
    df, seen = cut_lineage_observed(spark.range(100), n=F.count(F.lit(1)),
                                    total=F.sum("id"))
    assert (seen["n"], seen["total"]) == (100, 4950)
    assert df.count() == 100


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()


def test_concurrent_lineage_cuts_restore_adaptive_execution(spark):
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    frames = [spark.range(100).withColumn("x", F.lit(i)) for i in range(12)]
    with ThreadPoolExecutor(4) as pool:
        counts = [df.count() for df in pool.map(cut_lineage, frames)]
    assert counts == [100] * 12
    assert spark.conf.get(key) == before


def test_materialized_table_keeps_rows_and_schema_when_empty(spark):
    df = spark.range(5).select("id", F.lit(None).cast("string").alias("t"))
    assert materialize(df, "five").count() == 5
    empty = materialize(df.where("id > 9"), "none")
    assert empty.count() == 0
    assert empty.columns == ["id", "t"]


def test_a_finished_block_leaves_no_tables_of_its_own(spark):
    import os
    from graphloom.session import ensure_checkpoint_dir, materialize
    from graphloom.session import temporary_tables
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    kept = materialize(spark.range(3), "outside")
    before = set(os.listdir(folder))
    with temporary_tables(spark):
        assert materialize(spark.range(5), "inside").count() == 5
        assert set(os.listdir(folder)) - before
    assert set(os.listdir(folder)) == before
    assert kept.count() == 3


def test_measured_broadcasts_leave_out_what_only_looks_small_when_compressed(spark):
    from graphloom.session import measured_broadcasts
    keys = spark.range(200_000).select(F.xxhash64("id").alias("key"))
    with measured_broadcasts(spark):
        few, many = (keys.limit(n).groupBy("key").count() for n in (100, 200_000))
        for side, broadcast in ((few, True), (many, False)):
            joined = keys.join(side, "key")
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == broadcast
