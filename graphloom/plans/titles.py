"""Article titles over time.

A title counts from the time of the file that brought it.  Of all titles known at a
moment the one on the last line (greatest ``line_id``) holds, so a late file can
bring a title that newer files have already replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import join_side, known_edges
from graphloom.operators.history import as_of, count_overlaps, lifetimes
from graphloom.plans.articles import article_lines, article_vertices, link_lines
from graphloom.sources.lines import classify_vertex_lines, parse_edge_lines


def title_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, time, version, value)``: every title that a line gave an article."""
    return (classify_vertex_lines(article_lines(spark, folder))
            .where("status = 'ok'")
            .select(F.col("id").alias("key"), F.col("file_time").alias("time"),
                    F.col("line_id").alias("version"), F.col("name").alias("value")))


def link_titles_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every link with the title that its target had when the link was written.

    ``title`` is NULL where the target had no line by then; ``current_title`` is
    what it is called now.
    """
    vertices = article_vertices(spark, folder).select("id", "name")
    links = known_edges(vertices, parse_edge_lines(link_lines(spark, folder),
                                                   keep_time=True))
    titled = as_of(links.select(F.col("dst").alias("key"),
                                F.col("file_time").alias("time"), "line_id"),
                   title_versions(spark, folder))
    current = join_side(vertices.select(F.col("id").alias("key"),
                                        F.col("name").alias("current_title")))
    return titled.join(current, "key").select(
        "line_id", F.col("key").alias("dst"), F.col("time").alias("file_time"),
        F.col("value").alias("title"), "current_title")


def title_clash_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each article bore each title, and how many others bore it meanwhile."""
    spans = lifetimes(title_versions(spark, folder)).select(
        F.col("key").alias("id"), F.col("value").alias("name"), "since", "until")
    # Spans of one article never meet, so all that a span meets are of others.
    return count_overlaps(spans, "name").withColumnRenamed("overlaps", "clashes")
