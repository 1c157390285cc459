"""Running totals, latest values and positions in sorted order, without a hot task.

A window function sorts each of its groups in one task, and a window without groups
sorts everything in one.  Here the rows are dealt into ranges of the sort order
first, so that a large group is cut into several.  Every range is worked on by
itself and then gets what came before it: the running value at its left border.
Only groups that cross a border need that, and no two cross the same one, so the
values carried over borders are fewer than the ranges and can be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import materialize, shuffle_partitions

_RANGE = "_range"


def _in_ranges(rows: DataFrame, order: list[Column], ranges: int | None
               ) -> DataFrame:
    """Write ``rows`` dealt into ranges of ``order``, numbered in that order."""
    ranges = ranges or shuffle_partitions(rows.sparkSession)
    return materialize(
        rows.repartitionByRange(ranges, *order)
        .withColumn(_RANGE, F.spark_partition_id()), "ranges")


def running(rows: DataFrame, group: str, order: list[str],
            sums: dict[str, Column] | None = None,
            latest: dict[str, Column] | None = None,
            ranges: int | None = None) -> DataFrame:
    """Add running values of each ``group`` in ``order``, the row's own included.

    ``sums`` adds up an expression, ``latest`` keeps its greatest value that is not
    NULL.  Rows that ``order`` does not tell apart may come in either order, so give
    an order that is complete where it matters.  Rows with a NULL ``group`` are left
    out.
    """
    sums, latest = sums or {}, latest or {}
    placed = _in_ranges(rows.where(F.col(group).isNotNull()).select(
        "*", *[e.alias(f"_own_{n}") for n, e in {**sums, **latest}.items()]),
        [F.col(c) for c in (group, *order)], ranges)

    def totals(prefix: str) -> dict[str, Column]:
        return {n: (F.sum if n in sums else F.max)(f"{prefix}{n}")
                for n in (*sums, *latest)}

    pieces = placed.groupBy(group, _RANGE).agg(
        *[c.alias(f"_all_{n}") for n, c in totals("_own_").items()])
    before = Window.partitionBy(group).orderBy(_RANGE)
    borders = pieces.select(
        group, _RANGE, F.row_number().over(before).alias("_piece"),
        *[c.over(before.rowsBetween(Window.unboundedPreceding, -1))
          .alias(f"_before_{n}") for n, c in totals("_all_").items()]
    ).where("_piece > 1").drop("_piece")
    within = (Window.partitionBy(_RANGE, group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    here = placed.select(
        *rows.columns, _RANGE,
        *[c.over(within).alias(f"_here_{n}") for n, c in totals("_own_").items()])

    def joined(name: str) -> Column:
        both = F.col(f"_here_{name}"), F.col(f"_before_{name}")
        if name in latest:
            return F.greatest(*both)
        return reduce(Column.__add__, [F.coalesce(c, F.lit(0)) for c in both])

    return here.join(F.broadcast(borders), [group, _RANGE], "left").select(
        *rows.columns, *[joined(n).alias(n) for n in (*sums, *latest)])


def positions(rows: DataFrame, order: list[Column], first: int = 1,
              last: int | None = None, ranges: int | None = None) -> DataFrame:
    """The rows at positions ``first`` to ``last`` of ``order``, with ``position``.

    Positions start at 1; ``order`` must tell all rows apart.  Ranges that hold none
    of the wanted positions are counted but not sorted.
    """
    placed = _in_ranges(rows, order, ranges)
    # One row per range reaches the driver.
    counts = sorted(tuple(r) for r in placed.groupBy(_RANGE).count().collect())
    wanted, before = [], 0
    for number, count in counts:
        if before + count >= first and (last is None or before < last):
            wanted.append((number, before))
        before += count
    starts = rows.sparkSession.createDataFrame(
        wanted, f"{_RANGE} int, _before bigint")
    place = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*order))
    found = placed.join(F.broadcast(starts), _RANGE).select(
        (F.col("_before") + place).alias("position"), *rows.columns)
    return found.where((F.col("position") >= first)
                       & (F.lit(last is None) | (F.col("position") <= F.lit(last))))
