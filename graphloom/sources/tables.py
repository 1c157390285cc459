"""Access to the stored input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``.  The
helpers only build lazy scans; Catalyst prunes columns and pushes filters into
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("article_lines", "link_lines", "nodes", "arcs", "persons",
          "relationships", "rank_dumps")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(folder, name))
