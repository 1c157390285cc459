"""Social property graph of persons and typed relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import strip_ws
from graphloom.operators.graph import (
    Graph, flag_endpoints, join_side, require_unique_ids)
from graphloom.operators.pagerank import pagerank, top_ranked
from graphloom.operators.ranking import (
    damping_sweep, distribution_stats, rank_stabilization, top_per_group)
from graphloom.session import materialize, scratch_dir
from graphloom.sources.tables import read_table

MAX_PLAUSIBLE_AGE = 130


def persons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "persons").select("person_id", "name",
                                                       "age")


def relationships(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "relationships").select(
        "src", "dst", "relationship")


def normalise_type(col) -> F.Column:
    """Relationship type trimmed of outer whitespace and lower-cased."""
    return F.lower(strip_ws(col))


def _flag_relationships(spark: SparkSession, folder: str) -> DataFrame:
    flagged = flag_endpoints(relationships(spark, folder), persons(
        spark, folder).select(F.col("person_id").alias("id")))
    return flagged.select(
        "src", "dst", "relationship",
        F.when(~F.col("src_known"), "unknown_src")
        .when(~F.col("dst_known"), "unknown_dst")
        .when(F.col("relationship").isNull(), "null_type").alias("reason"))


def social_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Relationships between known persons with a normalised type."""
    return (_flag_relationships(spark, folder)
            .where(F.col("reason").isNull())
            .select("src", "dst",
                    normalise_type("relationship").alias("relationship")))


def rejected_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Relationships the graph cannot hold, with the first reason."""
    return _flag_relationships(spark, folder).where(
        F.col("reason").isNotNull())


def person_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose name or age would mislead a display of the graph."""
    p = persons(spark, folder)
    issue = (F.when(F.col("name").isNull(), "null_name")
             .when(F.col("name") != strip_ws("name"), "padded_name")
             .when(F.col("age").isNull(), "null_age")
             .when((F.col("age") < 0) | (F.col("age") > MAX_PLAUSIBLE_AGE),
                   "age_out_of_range"))
    return (p.select("person_id", "name", "age", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def relationship_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Edges, distinct senders and distinct receivers per type."""
    return (social_edges(spark, folder).groupBy("relationship")
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.count_distinct("src").alias("sources"),
                 F.count_distinct("dst").alias("targets")))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming follows and friend links of every person."""
    counts = (social_edges(spark, folder).groupBy(F.col("dst").alias("person_id"))
              .agg(F.sum(F.when(F.col("relationship") == "follow", 1)
                         .otherwise(0)).cast("bigint").alias("followers"),
                   F.sum(F.when(F.col("relationship") == "friend", 1)
                         .otherwise(0)).cast("bigint").alias("friended_by")))
    return (persons(spark, folder).select("person_id")
            .join(counts, "person_id", "left")
            .select("person_id",
                    F.coalesce("followers", F.lit(0)).alias("followers"),
                    F.coalesce("friended_by", F.lit(0)).alias("friended_by")))


def friend_suggestion_job(spark: SparkSession, folder: str,
                          k: int = 10) -> DataFrame:
    """The ``k`` persons who share most friends with each person, not yet friends.

    Friendship has no direction and counts once.  The work grows with the sum
    of squared friend counts, which people keep small; the join on the shared
    friend is written under adaptive execution, which splits a popular one.
    """
    pairs = (social_edges(spark, folder)
             .where("relationship = 'friend' AND src <> dst")
             .select(F.explode(F.array(
                 F.struct(F.col("src").alias("person_id"),
                          F.col("dst").alias("friend")),
                 F.struct(F.col("dst").alias("person_id"),
                          F.col("src").alias("friend")))).alias("pair"))
             .select("pair.*").distinct())
    friends = materialize(pairs, "friends")
    others = friends.select(F.col("person_id").alias("id"), "friend")
    shared = (friends.join(others, "friend").where("person_id <> id")
              .groupBy("person_id", "id")
              .agg(F.count(F.lit(1)).alias("mutual_friends")))
    new = shared.join(friends.select("person_id", F.col("friend").alias("id")),
                      ["person_id", "id"], "left_anti")
    return top_per_group(new, "person_id", k, "mutual_friends").select(
        "person_id", "position", F.col("id").alias("suggested_id"),
        "mutual_friends")


def relationship_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored type spelling, its normalised form and its row count."""
    return (relationships(spark, folder)
            .groupBy(F.col("relationship").alias("stored"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("stored", normalise_type("stored").alias("normalised"),
                    "rows"))


def social_graph(spark: SparkSession, folder: str) -> Graph:
    vertices = persons(spark, folder).withColumnRenamed("person_id", "id")
    require_unique_ids(vertices)
    return Graph(vertices, social_edges(spark, folder))


def social_pagerank(spark: SparkSession, folder: str,
                    iterations: int = 11) -> DataFrame:
    """PageRank of every person over all relationship types."""
    return pagerank(social_graph(spark, folder), iterations).select(
        "id", "name", "age", "pagerank")


def social_top_ranked(spark: SparkSession, folder: str,
                      k: int = 10) -> DataFrame:
    """The ``k`` most central persons."""
    return top_ranked(social_pagerank(spark, folder), k, extra=["name"])


def social_rank_stabilization(spark: SparkSession, folder: str,
                              k: int = 10, max_iter: int = 19) -> DataFrame:
    """First round count at which the ordered top ``k`` persons settle."""
    g = social_graph(spark, folder)
    settled = rank_stabilization(g, k, max_iter)
    return (settled.top.join(g.vertices.select("id", "name"), "id")
            .select(F.lit(settled.iterations).cast("int").alias("iterations"),
                    F.lit(settled.converged).alias("converged"),
                    "position", "id", "name", "pagerank"))


def social_damping_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Damping sweep of the social graph, summarised per damping value."""
    return distribution_stats(damping_sweep(social_graph(spark, folder)))


def social_graph_job(spark: SparkSession, folder: str,
                     output: str | None = None) -> DataFrame:
    """Every kept relationship with both people; rejected rows set aside."""
    target = output or scratch_dir(spark, "social")
    rejected_relationships(spark, folder).write.mode("overwrite").parquet(
        f"{target}/quarantine/relationships")
    p = join_side(persons(spark, folder))
    src = p.select(F.col("person_id").alias("src"),
                   F.col("name").alias("src_name"),
                   F.col("age").alias("src_age"))
    dst = p.select(F.col("person_id").alias("dst"),
                   F.col("name").alias("dst_name"),
                   F.col("age").alias("dst_age"))
    return (social_edges(spark, folder).join(src, "src").join(dst, "dst")
            .select("src", "src_name", "src_age", "dst", "dst_name",
                    "dst_age", "relationship"))
