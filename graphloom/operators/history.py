"""Values that change over time: as-of lookups, lifetimes and their overlaps.

A history is a table of versions: a key, the time from which the version is known, a
number that orders versions (the greatest known one holds, even if an older one
becomes known later) and a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.ordered import running


def as_of(events: DataFrame, versions: DataFrame, value: str = "value"
          ) -> DataFrame:
    """Add to each event the value that its key had at the time of the event.

    ``events`` has ``key``, ``time`` and any further columns; ``versions`` has
    ``key``, ``time``, ``version`` and ``value``.  A version counts from its own
    time on.  The value is NULL for events before the first version, and for those
    without a key or time.  Both tables are merged in time order, and a key with
    very many events is cut into several ranges of time.
    """
    others = [c for c in events.columns if c not in ("key", "time")]
    asked = events.where("key IS NOT NULL").select(
        "key", "time", F.lit(1).alias("_kind"),
        F.struct(F.lit(True).alias("_asked"), *others).alias("_event"))
    known = versions.where("key IS NOT NULL AND time IS NOT NULL").select(
        "key", "time", F.lit(0).alias("_kind"),
        F.struct("version", F.col(value).alias("value")).alias("_version"))
    merged = running(
        known.unionByName(asked, allowMissingColumns=True), "key",
        ["time", "_kind"],
        latest={"_latest": F.col("_version")}).where("_kind = 1")
    found = merged.select(
        "key", "time", *[F.col(f"_event.{c}").alias(c) for c in others],
        F.col("_latest.value").alias(value))
    keyless = events.where("key IS NULL").withColumn(
        value, F.lit(None).cast(versions.schema[value].dataType))
    return found.unionByName(keyless).select(*events.columns, value)


def lifetimes(versions: DataFrame) -> DataFrame:
    """``(key, value, since, until)``: the spans in which a key kept one value.

    ``until`` is NULL for the value that still holds.  Versions that repeat the
    current value don't end its span; a value that returns starts a new one.
    """
    # One row per key and time; what a key can gather is the number of times.
    steps = versions.where("key IS NOT NULL AND time IS NOT NULL").groupBy(
        "key", "time").agg(F.max(F.struct("version", "value")).alias("latest"))
    by_time = Window.partitionBy("key").orderBy("time")
    held = steps.select("key", "time", F.max("latest").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .getField("value").alias("value"))
    changes = held.select(
        "key", "time", "value",
        (F.row_number().over(by_time) == 1).alias("_first"),
        F.lag("value").over(by_time).alias("_before")).where(
        F.col("_first") | ~F.col("value").eqNullSafe(F.col("_before")))
    return changes.select(
        "key", "value", F.col("time").alias("since"),
        F.lead("time").over(by_time).alias("until"))


def count_overlaps(spans: DataFrame, group: str) -> DataFrame:
    """Add ``overlaps``: how many other spans of the same ``group`` meet each span.

    A span holds its ``since`` but not its ``until`` (NULL: it has no end), and must
    not be empty.  No pairs are formed: the spans that a span meets are those that
    start before it ends, less those that end by the time it starts.  Both are
    running counts over the sorted borders, so a group of any size is no burden.
    Spans with a NULL ``group`` meet none.
    """
    borders = spans.where(F.col(group).isNotNull()).withColumn(
        "_id", F.struct(*spans.columns)).select(group, "_id", F.explode(F.array(
            # At one moment ends come before starts, and both before questions
            # about ends; questions about starts come before all of them.
            F.struct(F.col("until").alias("_at"), F.lit(0).alias("_kind")),
            F.struct(F.col("until").alias("_at"), F.lit(1).alias("_kind")),
            F.struct(F.col("since").alias("_at"), F.lit(2).alias("_kind")),
            F.struct(F.col("since").alias("_at"), F.lit(3).alias("_kind"))))
        .alias("_border")).select(
        group, "_id", F.col("_border._at").isNull().alias("_open"),
        "_border._at", "_border._kind")
    counted = running(
        borders, group, ["_open", "_at", "_kind"],
        sums={"_started": (F.col("_kind") == 2).cast("bigint"),
              "_ended": ((F.col("_kind") == 1) & ~F.col("_open"))
              .cast("bigint")})
    # The question about starts (0) and that about ends (3) are put together.
    met = counted.where("_kind IN (0, 3)").groupBy(group, "_id").agg(
        F.sum(F.when(F.col("_kind") == 0, F.col("_started"))
              .otherwise(-F.col("_ended"))).alias("_met"),
        F.sum((F.col("_kind") == 0).cast("bigint")).alias("_rows"))
    # Equal rows were put together and asked once each.
    found = met.select(
        "_id", F.expr("_met div _rows - 1").alias("overlaps"),
        F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    return found.select("_id.*", "overlaps").unionByName(
        spans.where(F.col(group).isNull()).withColumn(
            "overlaps", F.lit(0).cast("bigint")))
