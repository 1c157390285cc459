"""How the links between articles change from day to day and month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.time import utc_day
from graphloom.operators.differences import version_differences
from graphloom.operators.graph import known_edges
from graphloom.plans.articles import article_vertices, link_lines
from graphloom.session import scratch_dir
from graphloom.sources.lines import parse_edge_lines

# 2**14 registers: a standard error of 0.8 percent.
SKETCH_BITS = 14


def link_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Links added, removed or repeated differently from one month to the next.

    The links whose file was written in a UTC month are that month's version of the
    link list.  It is compared with that of the last month before it that has any.
    """
    links = known_edges(article_vertices(spark, folder),
                        parse_edge_lines(link_lines(spark, folder), keep_time=True))
    months = links.select(
        F.trunc(utc_day("file_time"), "month").alias("version"), "src", "dst")
    return version_differences(months).select(
        F.col("version").alias("month"), "src", "dst", "before", "after",
        F.when(F.col("before") == 0, "added").when(F.col("after") == 0, "removed")
        .otherwise("recounted").alias("change"))


def daily_linkers(links: DataFrame) -> DataFrame:
    """``(id, day, links, sketch)`` per link target and UTC day of ``file_time``.

    The sketch estimates how many different sources linked to the target.  Sketches
    of several days add up to that of all of them, a source counting once.
    """
    return links.groupBy(F.col("dst").alias("id"),
                         utc_day("file_time").alias("day")).agg(
        F.count(F.lit(1)).alias("links"),
        F.hll_sketch_agg("src", SKETCH_BITS).alias("sketch"))


def _rolled_up(summaries: DataFrame, start) -> DataFrame:
    return summaries.groupBy("id", start.alias("start")).agg(
        F.sum("links").alias("links"), F.hll_union_agg("sketch").alias("sketch"))


def linker_rollup(spark: SparkSession, folder: str, output: str | None = None
                  ) -> DataFrame:
    """Links and different linkers of every target per day, month and in total.

    Daily summaries are written to ``output/days``, monthly ones, made of those, to
    ``output/months``; the totals come from the months.  The links are read once.
    """
    target = (output or scratch_dir(spark, "linkers")).rstrip("/")
    daily_linkers(parse_edge_lines(link_lines(spark, folder), keep_time=True)
                  ).write.mode("overwrite").parquet(f"{target}/days")
    days = spark.read.parquet(f"{target}/days").withColumnRenamed("day", "start")
    _rolled_up(days, F.trunc("start", "month")).write.mode("overwrite").parquet(
        f"{target}/months")
    months = spark.read.parquet(f"{target}/months")
    levels = {"day": days, "month": months,
              "total": _rolled_up(months, F.lit(None).cast("date"))}
    parts = [rows.select(
        "id", F.lit(level).alias("level"), "start", "links",
        F.hll_sketch_estimate("sketch").cast("double").alias("linkers"))
        for level, rows in levels.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
