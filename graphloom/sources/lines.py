"""Readers for vertex and edge lists that arrive as text lines.

Each input row is one raw line plus where it came from.  A vertex line is an
id, a run of whitespace and a display name; an edge line is exactly two ids
separated by whitespace.  Every line is classified once, in a single
projection that Spark fuses into the scan, so parsing and quarantining the
same input never read it twice when both are derived from one frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import (
    BLANK_LINE, ONE_FIELD_LINE, TWO_FIELD_LINE, TWO_FIELDS, split_ws,
    strip_ws)

LINE_SCHEMA = ("line_id bigint, source_file string, line_no int, "
               "file_time timestamp, line string")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw text lines (Parquet with the line schema)."""
    return spark.read.parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files into the line schema.

    ``line_id`` orders lines by file and position within the file; the file's
    modification time stands in for ``file_time``.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_time"))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"), "source_file",
        F.lit(None).cast("int").alias("line_no"), "file_time", "line")


def read_vertices(spark: SparkSession, path: str,
                  drop_malformed: bool = False) -> DataFrame:
    """``(id, name)`` from text files of ``id<whitespace>name`` lines.

    Blank lines are skipped.  A line without a name is an error, found before
    anything is returned; with ``drop_malformed`` such lines are left out.
    """
    lines = read_text_files(spark, path)
    if not drop_malformed:
        _fail_on_malformed(malformed_vertex_lines(lines), path)
    return parse_vertex_lines(lines).select("id", "name")


def read_edges(spark: SparkSession, path: str,
               drop_malformed: bool = False) -> DataFrame:
    """``(src, dst)`` from text files of two whitespace-separated ids a line.

    Repeated lines and self-loops are kept.  A line with one field or with
    three or more is an error; with ``drop_malformed`` it is left out.
    """
    lines = read_text_files(spark, path)
    if not drop_malformed:
        _fail_on_malformed(malformed_edge_lines(lines), path)
    return parse_edge_lines(lines).select("src", "dst")


def _fail_on_malformed(malformed: DataFrame, path: str) -> None:
    bad = malformed.limit(1).collect()
    if bad:
        raise ValueError(f"malformed line in {path}: {bad[0]['line']!r}")


def _vertex_status() -> F.Column:
    line = F.col("line")
    return (F.when(line.rlike(BLANK_LINE), "blank")
            .when(line.rlike(ONE_FIELD_LINE), "one_field")
            .otherwise("ok"))


def _edge_status() -> F.Column:
    line = F.col("line")
    return (F.when(line.rlike(TWO_FIELD_LINE), "ok")
            .when(line.rlike(BLANK_LINE), "blank")
            .when(line.rlike(ONE_FIELD_LINE), "one_field")
            .otherwise("extra_fields"))


def _vertex_fields(parts: F.Column) -> list[F.Column]:
    return [F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name")]


def classify_vertex_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'blank', 'one_field'), ``id`` and ``name``.

    The line is stripped of outer whitespace and split once at the first run
    of whitespace; the name keeps its inner spacing exactly.  The status is
    one anchored pattern match per shape, so a filter on it never repeats the
    split.
    """
    parts = split_ws(strip_ws("line"), 2)
    ok = F.col("status") == "ok"
    return (lines.withColumn("status", _vertex_status())
            .select("*", *[F.when(ok, c).alias(n) for c, n in
                           zip((F.get(parts, 0), F.get(parts, 1)),
                               ("id", "name"))]))


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'blank', 'one_field', 'extra_fields'), ``src``, ``dst``.

    The two fields are captured by the same anchored pattern that decides
    validity.
    """
    ok = F.col("status") == "ok"
    return (lines.withColumn("status", _edge_status())
            .select("*", *[F.when(ok, F.regexp_extract("line", TWO_FIELDS, g))
                           .alias(n) for g, n in ((1, "src"), (2, "dst"))]))


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """One ``(line_id, id, name)`` row per well-formed vertex line."""
    parts = split_ws(strip_ws("line"), 2)
    return (lines.where(~F.col("line").rlike(BLANK_LINE)
                        & ~F.col("line").rlike(ONE_FIELD_LINE))
            .select("line_id", *_vertex_fields(parts)))


def parse_edge_lines(lines: DataFrame, keep_time: bool = False) -> DataFrame:
    """One ``(line_id, src, dst)`` row per valid edge line.

    Repeated lines and self-loops are kept; ids are exact text.  The fields
    are pattern captures, which Spark knows are never NULL for a non-NULL
    line, so joins on them add no extra evaluation.
    """
    extra = ["file_time"] if keep_time else []
    return (lines.where(F.col("line").rlike(TWO_FIELD_LINE))
            .select("line_id",
                    F.regexp_extract("line", TWO_FIELDS, 1).alias("src"),
                    F.regexp_extract("line", TWO_FIELDS, 2).alias("dst"),
                    *extra))


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows of a classified line table: not blank and not usable."""
    return (classified
            .where(~F.col("status").isin("ok", "blank"))
            .select("line_id", "source_file", "line_no", "line",
                    F.col("status").alias("reason")))


def malformed_vertex_lines(lines: DataFrame) -> DataFrame:
    """Vertex lines with an id but no name."""
    return malformed_lines(classify_vertex_lines(lines))


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """Edge lines with one field or with three or more."""
    return malformed_lines(classify_edge_lines(lines))


def latest_by_key(rows: DataFrame, key: str, order: str,
                  values: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    Written as an aggregate (``max_by``) rather than a window so that Spark
    combines map-side: a key repeated a million times still ships one partial
    row per map partition, never its whole group to one task.
    """
    aggs = [F.max_by(v, order).alias(v) for v in values]
    return rows.groupBy(key).agg(*aggs, F.max(order).alias(order))
