"""Bursts of links: spells in which new links to an article keep coming.

The lines to one target belong to one burst as long as none comes more than a pause
after the one before it.  Files can be late, and a late line can close the gap between
two bursts.  So every batch stores its lines and works out anew the bursts of those
targets that it has lines for, from all their lines; the order of arrival then makes no
difference.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.operators.graph import join_side
from graphloom.sources.batches import AppendedBatches, KeyedBatches
from graphloom.sources.lines import classify_edge_lines

PAUSE = timedelta(days=7)
_LINES = "dst string, src string, file_time timestamp, links bigint"
_BURST = ("first_time timestamp, last_time timestamp, links bigint, "
          "linkers bigint")


def find_bursts(lines: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """``(id, first_time, last_time, links, linkers)`` of ``lines``.

    ``lines`` has ``dst, src, file_time`` and ``links``, the number of equal lines.
    Lines without a target or a time are left out.  Borders between bursts are found
    on one row per target and file time, and linkers are counted after equal ones of
    one burst were put together, so no task gathers the lines of a hub.
    """
    lines = lines.where("dst IS NOT NULL AND file_time IS NOT NULL")
    times = lines.select("dst", "file_time").distinct()
    by_time = Window.partitionBy("dst").orderBy("file_time")
    gap = (F.unix_micros("file_time")
           - F.unix_micros(F.lag("file_time").over(by_time)))
    micros = pause // timedelta(microseconds=1)
    begins = times.withColumn("_begin", F.when(
        gap.isNull() | (gap > micros), F.col("file_time")))
    bursts = begins.select("dst", "file_time", F.max("_begin").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("first_time"))
    placed = lines.join(join_side(bursts), ["dst", "file_time"])
    linkers = placed.groupBy("dst", "first_time", "src").agg(
        F.max("file_time").alias("last_time"), F.sum("links").alias("links"))
    return linkers.groupBy(F.col("dst").alias("id"), "first_time").agg(
        F.max("last_time").alias("last_time"), F.sum("links").alias("links"),
        F.count("src").alias("linkers"))


def _tables(spark: SparkSession, folder: str
            ) -> tuple[AppendedBatches, KeyedBatches]:
    return (AppendedBatches(spark, f"{folder}/lines", _LINES),
            KeyedBatches(spark, f"{folder}/bursts",
                         f"id string, bursts array<struct<{_BURST}>>", "id"))


def follow_bursts(lines: DataFrame, folder: str, pause: timedelta = PAUSE,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the bursts of a stream of link lines in tables below ``folder``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stored, bursts = _tables(batch.sparkSession, folder)
        stored.write(
            classify_edge_lines(batch).where("status = 'ok'")
            .groupBy("dst", "src", "file_time")
            .agg(F.count(F.lit(1)).alias("links")), batch_id)
        touched = join_side(stored.batches().where(
            F.col("batch") == batch_id).select("dst").distinct())
        found = find_bursts(
            stored.up_to(batch_id).join(touched, "dst", "left_semi"), pause)
        # A target's list has at most one burst per pause of history.
        bursts.write(found.groupBy("id").agg(F.collect_list(F.struct(
            "first_time", "last_time", "links", "linkers")).alias("bursts")),
            batch_id)

    writer = (lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """All bursts after the last finished batch."""
    _, bursts = _tables(spark, folder)
    return bursts.up_to(bursts.last_batch()).select(
        "id", F.inline("bursts"))
