"""Publishing the validated graphs, with what was rejected beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import require_unique_ids, split_by_endpoints
from graphloom.plans import articles, social, weighted
from graphloom.session import materialize, scratch_dir


def _collect_datasets(spark: SparkSession, folder: str
                      ) -> dict[tuple[str, str], DataFrame]:
    bad_links = articles.malformed_link_lines(spark, folder)
    vertices = articles.article_vertices(spark, folder)
    edges, dangling = split_by_endpoints(
        vertices, articles.parse_link_lines(spark, folder))
    return {
        ("article", "vertices"): vertices,
        ("article", "edges"): edges,
        ("article", "rejected_vertices"):
            articles.malformed_article_lines(spark, folder),
        ("article", "rejected_edges"):
            bad_links.unionByName(dangling, allowMissingColumns=True),
        ("weighted", "vertices"): weighted.weighted_graph_nodes(spark, folder),
        ("weighted", "edges"): weighted.valid_arcs(spark, folder),
        ("weighted", "rejected_edges"): weighted.invalid_arcs(spark, folder),
        ("social", "vertices"): social.persons(spark, folder)
            .withColumnRenamed("person_id", "id"),
        ("social", "edges"): social.social_edges(spark, folder),
        ("social", "rejected_edges"):
            social.rejected_relationships(spark, folder),
    }


def _write_version(data: DataFrame, base: str) -> tuple[str, int]:
    """Write ``data`` under a name made from its rows; return path and rows.

    Equal rows get an equal name, so a dataset that is already there is left
    alone, and another one never replaces it.  What a run that was cut short left
    under the name is passed over; the rows then go to the next free one.
    """
    spark = data.sparkSession
    digest = F.sum(F.xxhash64(*data.columns).cast("decimal(38,0)"))
    rows, total = data.agg(F.count(F.lit(1)), digest).first()
    name = f"{base}/rows-{rows}-{int(total or 0) % 2**64:016x}"
    for path in (name, *(f"{name}-{again}" for again in range(2, 100))):
        data.write.mode("ignore").parquet(path)
        if spark.read.schema(data.schema).parquet(path).count() == rows:
            return path, rows
    raise RuntimeError(f"{name} and all names after it hold incomplete rows")


def publish_graphs(spark: SparkSession, folder: str, output: str,
                   mode: str = "fail") -> DataFrame:
    """Validate the article, weighted and social graphs and write them.

    Nothing is written below ``output`` unless every check passes.  With mode
    ``fail`` a malformed article or link line is an error; with ``drop`` such
    lines go to the rejected rows.  A NULL or repeated vertex id is an error in
    both.  Returns ``(graph, dataset, location, rows)``, one row per dataset.
    """
    if mode not in ("fail", "drop"):
        raise ValueError(f"mode must be 'fail' or 'drop', not {mode!r}")
    if mode == "fail":
        for find in (articles.malformed_article_lines,
                     articles.malformed_link_lines):
            for row in find(spark, folder).limit(1).collect():
                raise ValueError(f"malformed line {row['line_id']}: "
                                 f"{row['line']!r}")
    datasets = {key: materialize(data, "-".join(key)) for key, data in
                _collect_datasets(spark, folder).items()}
    for (_, dataset), data in datasets.items():
        if dataset == "vertices":
            require_unique_ids(data)
    manifest = [(*key, *_write_version(data, "/".join((output, *key))))
                for key, data in datasets.items()]
    return spark.createDataFrame(
        manifest, "graph string, dataset string, location string, rows bigint")


def graph_publish_job(spark: SparkSession, folder: str,
                      output: str | None = None) -> DataFrame:
    """Publish all graphs, setting malformed lines aside."""
    return publish_graphs(spark, folder,
                          output or scratch_dir(spark, "published"), "drop")
