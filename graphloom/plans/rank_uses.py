"""Jobs built on article ranks: a title search index, a monthly history, pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.time import utc_day
from graphloom.operators.graph import Graph, join_side
from graphloom.operators.ordered import positions
from graphloom.operators.pagerank import pagerank
from graphloom.operators.ranking import top_per_group
from graphloom.plans.articles import (
    article_lines, link_lines, pagerank_articles)
from graphloom.session import materialize
from graphloom.sources.lines import classify_vertex_lines, parse_edge_lines

# A run of letters, combining marks and digits or other numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"


def title_search_job(spark: SparkSession, folder: str,
                     k: int = 10) -> DataFrame:
    """For every title word, the ``k`` highest-ranked articles that have it.

    ``matches`` counts all of them.  Both the count and the top ``k`` are
    reduced before they are shuffled, so a word in every title costs no more
    per partition than a rare one.
    """
    ranked = materialize(pagerank_articles(spark, folder), "ranked-articles")
    found = F.regexp_extract_all("name", F.lit(WORD), F.lit(0))
    words = ranked.select("id", "pagerank", F.explode(F.array_distinct(
        F.transform(found, F.lower))).alias("word"))
    matches = words.groupBy("word").agg(F.count(F.lit(1)).alias("matches"))
    return (top_per_group(words, "word", k).join(matches, "word")
            .join(ranked.select("id", "name"), "id")
            .select("word", "position", "id", "name", "pagerank", "matches"))


def _in_each_month(rows: DataFrame, months: list[date], ids: list[str]
                   ) -> DataFrame:
    """A copy of each row per month from its ``since`` on, named in ``ids``."""
    later = F.filter(F.array(*[F.lit(m) for m in months]),
                     lambda m: m >= F.col("since"))
    return rows.select(*ids, F.explode(later).alias("month")).select(
        *[F.concat(F.col("month").cast("string"), F.col(i)).alias(i)
          for i in ids])


def monthly_rank_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every article's rank at the end of each month, and the one before.

    A month's graph holds the lines whose file time lies before its end, so
    late files count where they belong.  The graphs of all months are ranked
    together, as separate parts of one graph whose ids begin with the month;
    ranks are then scaled within each month.
    """
    month = F.trunc(utc_day("file_time"), "month").alias("month")
    article_months = article_lines(spark, folder).select("line", month)
    lines = link_lines(spark, folder)
    # As many rows as the calendar has months.
    months = [r["month"] for r in article_months.select("month").union(
        lines.select(month)).where("month IS NOT NULL").distinct().collect()]
    first = join_side(classify_vertex_lines(article_months)
                      .where("status = 'ok'").groupBy("id")
                      .agg(F.min("month").alias("since")))

    vertices = materialize(_in_each_month(first, months, ["id"]),
                           "monthly-articles")
    links = parse_edge_lines(lines, keep_time=True).select("src", "dst", month)
    for end in ("src", "dst"):
        links = links.join(first.select(F.col("id").alias(end),
                                        F.col("since").alias(f"{end}_since")),
                           end)
    links = links.select("src", "dst", F.greatest(
        "month", "src_since", "dst_since").alias("since"))
    edges = materialize(_in_each_month(links, months, ["src", "dst"]),
                        "monthly-links")
    ranks = materialize(
        pagerank(Graph(vertices, edges), normalize=False)
        .select(F.substring("id", 1, 10).cast("date").alias("month"),
                F.expr("substring(id, 11)").alias("id"), "pagerank"),
        "monthly-ranks")
    scale = ranks.groupBy("month").agg(
        (F.count(F.lit(1)) / F.sum("pagerank")).alias("scale"))
    scaled = ranks.join(F.broadcast(scale), "month").select(
        "month", "id", (F.col("pagerank") * F.col("scale")).alias("pagerank"))
    # An article's rows are one per month, so its window stays short.
    before = F.lag("pagerank").over(Window.partitionBy("id").orderBy("month"))
    return scaled.withColumn("previous", before)


def article_rank_positions(spark: SparkSession, folder: str, first: int = 1,
                           last: int | None = None) -> DataFrame:
    """The articles at positions ``first`` to ``last`` of the ranking.

    Ordered as in the top 10: by rank rounded to nine decimals, then by id.
    """
    return positions(
        pagerank_articles(spark, folder),
        [F.round("pagerank", 9).desc(), F.col("id").asc()], first, last)
