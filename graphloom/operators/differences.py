"""What changed between versions of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import materialize

BUCKETS = 1024


def version_differences(edges: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(version, src, dst, before, after)``: pairs linked a different number of times.

    ``edges`` has ``version, src, dst``, one row per edge.  Each version is compared
    with the one before it in order; the first has nothing to be compared with.

    Pairs are dealt into buckets by a hash of their ends, and every bucket gets a
    digest of its pairs and counts.  Buckets whose digests agree in two versions hold
    the same edges; only the pairs of the others are compared.
    """
    pairs = edges.groupBy("version", "src", "dst").agg(
        F.count(F.lit(1)).alias("n")).withColumn(
        "bucket", F.pmod(F.xxhash64("src", "dst"), F.lit(buckets)).cast("int"))
    pairs = materialize(pairs, "edge-pairs")
    versions = pairs.select("version").distinct()
    following = versions.select("version", F.lead("version").over(
        Window.orderBy("version")).alias("next"))
    # Two independent digests: a sum and an XOR of hashes with other seeds.
    digests = pairs.groupBy("version", "bucket").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.bit_xor(F.xxhash64("src", "dst", "n")).alias("mixed"),
        F.sum(F.xxhash64("n", "dst", "src").cast("decimal(20,0)")).alias("summed"))
    digest = F.struct("pairs", "mixed", "summed")
    following = F.broadcast(following.where("next IS NOT NULL"))
    older = digests.join(following, "version").select(
        F.col("next").alias("version"), "bucket", digest.alias("old"))
    newer = digests.join(following.select(F.col("next").alias("version")),
                         "version").select("version", "bucket", digest.alias("new"))
    changed = newer.join(older, ["version", "bucket"], "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))).select("version", "bucket")
    sides = pairs.join(following, "version", "left").select(
        "src", "dst", "bucket", F.explode(F.array(
            F.struct(F.col("version"), F.lit(0).cast("bigint").alias("before"),
                     F.col("n").alias("after")),
            F.struct(F.col("next").alias("version"), F.col("n").alias("before"),
                     F.lit(0).cast("bigint").alias("after")))).alias("side")
    ).select("src", "dst", "bucket", "side.*")
    return (sides.join(F.broadcast(changed), ["version", "bucket"], "left_semi")
            .groupBy("version", "src", "dst")
            .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
            .where("before != after"))
