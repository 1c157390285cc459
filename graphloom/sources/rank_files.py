"""Stored rank distributions: one list of numbers per damping value.

A distribution is named ``dist_D.DD.txt`` after its damping value.  Spark
writes every distribution as a dataset (a folder of that name holding part
files written in parallel), so no single task writes or reads a whole
distribution.  Readers accept both plain files and such folders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import base_name, parse_number, strip_ws

# File name of one distribution: dist_, one digit, a dot, two digits, .txt
DIST_NAME = "^dist_([0-9]\\.[0-9]{2})\\.txt$"


def classify_rank_lines(rows: DataFrame, name: F.Column) -> DataFrame:
    """Add ``counted``, ``damping``, ``status`` and ``pagerank``.

    ``name`` is the file name that decides whether the row counts.  Status is
    'blank', 'accepted' (a finite number) or 'rejected'; rows of files that
    do not count get status NULL.
    """
    stripped = strip_ws("line")
    value = parse_number(stripped)
    counted = name.rlike(DIST_NAME)
    return rows.select(
        "*",
        counted.alias("counted"),
        F.when(counted, F.regexp_extract(name, DIST_NAME, 1).cast("double"))
        .alias("damping"),
        F.when(counted,
               F.when(stripped == "", "blank")
               .when(value.isNotNull(), "accepted")
               .otherwise("rejected")).alias("status"),
        F.when(counted, value).alias("pagerank"))


def classify_rank_dumps(dumps: DataFrame) -> DataFrame:
    """Classify rows of a stored dump table by the base name of the file."""
    return classify_rank_lines(dumps, base_name("file_path"))


def read_rank_dumps(dumps: DataFrame) -> DataFrame:
    """``(dump_line_id, file_path, damping, pagerank)`` of accepted lines."""
    return (classify_rank_dumps(dumps).where(F.col("status") == "accepted")
            .select("dump_line_id", "file_path", "damping", "pagerank"))


def rank_dump_rejects(dumps: DataFrame) -> DataFrame:
    """Non-blank lines of counted files that are not finite numbers."""
    return (classify_rank_dumps(dumps).where(F.col("status") == "rejected")
            .select("dump_line_id", "file_path", "line_no", "line"))


def rank_dump_inventory(dumps: DataFrame) -> DataFrame:
    """Per stored file: counted or not, damping and line counts."""
    def count_of(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)) \
            .cast("bigint").alias(status)
    return (classify_rank_dumps(dumps).groupBy("file_path")
            .agg(F.first("counted").alias("counted"),
                 F.first("damping").alias("damping"),
                 F.count(F.lit(1)).alias("lines"),
                 count_of("accepted"), count_of("rejected"),
                 count_of("blank")))


def write_rank_distributions(ranks: DataFrame, path: str) -> DataFrame:
    """Write ``(damping, pagerank)`` as one headerless list per damping.

    Each damping value becomes ``path/dist_D.DD.txt``, a text dataset with
    one rank per line, written by as many tasks as the ranks have partitions.
    Values are printed with Spark's shortest round-trip double format.
    Returns ``(damping, file_name, values)`` per damping.
    """
    counts = (ranks.groupBy("damping").agg(F.count(F.lit(1)).alias("values"))
              .select("damping",
                      F.format_string("dist_%.2f.txt", "damping")
                      .alias("file_name"), "values"))
    written = counts.collect()
    base = path.rstrip("/")

    def write_one(row) -> None:
        (ranks.where(F.col("damping") == F.lit(row["damping"]))
         .select(F.col("pagerank").cast("string").alias("value"))
         .write.mode("overwrite").text(f"{base}/{row['file_name']}"))

    # One job per damping value, submitted together so that Spark's scheduler
    # can run their tasks side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(written))) as pool:
        list(pool.map(write_one, written))
    return ranks.sparkSession.createDataFrame(
        [(r["damping"], r["file_name"], r["values"]) for r in written],
        "damping double, file_name string, values bigint")


def read_rank_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``dist_D.DD.txt`` file or folder below ``path``.

    Returns ``(file_path, damping, pagerank)`` of accepted lines.  The name
    that counts is the last path segment of that form, so part files inside
    a distribution folder belong to it.
    """
    raw = spark.read.text(f"{path.rstrip('/')}/dist_*").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"))
    segment = F.regexp_extract("file_path", "(dist_[0-9]\\.[0-9]{2}\\.txt)"
                               "(/[^/]*)?$", 1)
    return (classify_rank_lines(raw, segment)
            .where(F.col("status") == "accepted")
            .select("file_path", "damping", "pagerank"))


def rank_quantiles(values: DataFrame, quantiles=(0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``pagerank`` per damping.

    ``percentile_approx`` keeps a mergeable sketch per group, so the largest
    distribution is summarised without sorting or gathering it; with the
    default accuracy the rank error is at most ``n / accuracy``.
    """
    pct = F.percentile_approx("pagerank", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (values.groupBy("damping")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
            .select("damping", "n",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def read_rank_distributions(spark: SparkSession, path: str) -> DataFrame:
    """``(damping, pagerank)`` of every distribution stored below ``path``."""
    return read_rank_files(spark, path).select("damping", "pagerank")
