"""Jobs over stored rank distribution lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.ranking import distribution_stats
from graphloom.session import scratch_dir
from graphloom.sources import rank_files as R
from graphloom.sources.tables import read_table


def rank_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_dumps")


def read_rank_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted values of files named like a distribution."""
    return R.read_rank_dumps(rank_dumps(spark, folder))


def rank_dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of counted files that are not finite numbers."""
    return R.rank_dump_rejects(rank_dumps(spark, folder))


def rank_dump_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader takes from each stored file."""
    return R.rank_dump_inventory(rank_dumps(spark, folder))


def rank_stats_job(spark: SparkSession, folder: str,
                   output: str | None = None) -> DataFrame:
    """Mean and normalised stddev of every stored damping value.

    Rejected lines are set aside under ``output/quarantine``; values of all
    folders with the same damping pool together.
    """
    target = output or scratch_dir(spark, "rank-stats")
    rank_dump_rejects(spark, folder).write.mode("overwrite").parquet(
        f"{target}/quarantine/rank_lines")
    return distribution_stats(read_rank_dumps(spark, folder))


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per damping value, how many ranks lie in buckets that double in width.

    Shows the shape of a distribution that the mean and deviation hide.  Bucket
    ``k`` holds ranks from ``2**k`` up to but not including ``2**(k + 1)``;
    ranks of zero or less share one bucket that is NULL.
    """
    ranks = read_rank_dumps(spark, folder)
    value = F.col("pagerank")
    near = F.floor(F.log2(value))
    # The logarithm of a value next to a power of two may round across it.
    bucket = (near + (value >= F.pow(F.lit(2.0), near + 1)).cast("int")
              - (value < F.pow(F.lit(2.0), near)).cast("int")).cast("int")
    return (ranks.select("damping", F.when(value > 0, bucket).alias("bucket"))
            .groupBy("damping", "bucket")
            .agg(F.count(F.lit(1)).alias("ranks"))
            .select("damping", "bucket",
                    F.pow(F.lit(2.0), "bucket").alias("lower"), "ranks"))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per damping."""
    return R.rank_quantiles(read_rank_dumps(spark, folder))
