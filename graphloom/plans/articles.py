"""Article link graph: loading, quarantine, profile and link analysis.

Inputs are two line tables: article lines (an id and a title) and link lines
(a source id and a target id).  Every function takes the session and the data
folder and returns a lazy DataFrame; the analysis jobs run their loops and
return the final table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import (
    Graph, complete_vertices, dangling_edges, flag_endpoints, known_edges,
    property_graph, split_by_endpoints)
from graphloom.operators.pagerank import (
    DEFAULT_RESET, SWEEP_DAMPINGS, pagerank, round_deltas, top_ranked)
from graphloom.operators.pagerank import pagerank_to_tolerance as _to_tol
from graphloom.operators.ranking import (
    damping_sweep as _sweep, distribution_stats, rank_stabilization as _settle,
    run_analysis, settled_tops, top_per_group)
from graphloom.operators.degrees import degrees, in_degrees, out_degrees
from graphloom.sources.lines import (
    classify_edge_lines, classify_vertex_lines, latest_by_key, malformed_lines,
    parse_edge_lines, parse_vertex_lines)
from graphloom.operators.random_walks import sampled_pagerank
from graphloom.session import cut_lineage, materialize, scratch_dir
from graphloom.sources.rank_files import (
    write_rank_distributions as write_rank_distributions_to)
from graphloom.sources.tables import read_table
from graphloom.sources.upsert import append_new, upsert_latest


def article_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_lines")


def link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines")


def parse_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, id, name)`` for every well-formed article line."""
    return parse_vertex_lines(article_lines(spark, folder))


def parse_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, src, dst)`` for every valid link line."""
    return parse_edge_lines(link_lines(spark, folder))


def malformed_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Article lines with an id but no title (reason ``one_field``)."""
    return malformed_lines(classify_vertex_lines(article_lines(spark, folder)))


def malformed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Link lines with one field or with three or more."""
    return malformed_lines(classify_edge_lines(link_lines(spark, folder)))


def article_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article id with the title of its latest line."""
    return latest_by_key(parse_article_lines(spark, folder), "id", "line_id",
                         ["name"]).select("id", "name", "line_id")


def duplicate_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more well-formed lines, with how many titles disagree.

    ``count_distinct(name)`` runs per id after grouping; Spark rewrites it
    into a two-level aggregate on ``(id, name)`` so no id's titles are
    gathered into one list.
    """
    return (parse_article_lines(spark, folder).groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("name").alias("names"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("lines") >= 2))


def link_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Valid link lines whose two endpoints are known article ids."""
    return known_edges(article_vertices(spark, folder),
                       parse_link_lines(spark, folder))


def dangling_links(spark: SparkSession, folder: str) -> DataFrame:
    """Valid link lines with an unknown endpoint and which one is unknown."""
    return dangling_edges(article_vertices(spark, folder),
                          parse_link_lines(spark, folder))


def complete_link_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Article vertices plus every id that only valid link lines mention."""
    vertices = article_vertices(spark, folder).select("id", "name")
    return complete_vertices(vertices, parse_link_lines(spark, folder))


def article_graph(spark: SparkSession, folder: str) -> Graph:
    """The link graph: latest article titles and edges between known ids.

    The vertices are written once, so that checking, ranking and naming them
    doesn't parse the article lines again each time.
    """
    vertices = materialize(article_vertices(spark, folder)
                           .select("id", "name"), "articles")
    return property_graph(vertices, parse_link_lines(spark, folder))


def article_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing links of every article, zero included."""
    return out_degrees(article_graph(spark, folder))


def article_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming links of every article, zero included."""
    return in_degrees(article_graph(spark, folder))


def _degrees(g: Graph) -> DataFrame:
    """``id, name, in_degree, out_degree`` of every vertex, in one pass."""
    return g.vertices.join(degrees(g), "id")


def sink_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that are linked to but link nowhere."""
    return (_degrees(article_graph(spark, folder))
            .where((F.col("out_degree") == 0) & (F.col("in_degree") > 0))
            .select("id", "name", "in_degree"))


def isolated_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles no edge touches."""
    return (_degrees(article_graph(spark, folder))
            .where((F.col("out_degree") == 0) & (F.col("in_degree") == 0))
            .select("id", "name"))


def parallel_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs linked more than once."""
    return (article_graph(spark, folder).edges
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
            .where(F.col("links") >= 2))


def in_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of articles per in-degree value."""
    return (article_in_degree(spark, folder).groupBy("in_degree")
            .agg(F.count(F.lit(1)).alias("articles")))


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the loaded graph and of what loading set aside.

    The link lines are read twice: one map-only pass classifies every line
    and flags unknown endpoints against the (measured, broadcast when small)
    article ids, giving malformed, blank, edge, self-loop and dangling counts
    in one aggregate; a second pass folds the edges into distinct pairs,
    from which the pair count and every vertex's in- and out-degree follow.
    """
    articles = classify_vertex_lines(article_lines(spark, folder))
    vertices = latest_by_key(articles.where(F.col("status") == "ok"), "id",
                             "line_id", ["name"])
    ids = cut_lineage(vertices.select("id"))
    # Without the lines themselves, which would pass both shuffles of a large load.
    links = flag_endpoints(classify_edge_lines(link_lines(spark, folder)).select(
        "status", "src", "dst"), ids)
    ok = F.col("status") == "ok"
    known = ok & F.col("src_known") & F.col("dst_known")

    def count_if(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    line_counts = links.agg(
        count_if(known).alias("edges"),
        count_if(known & (F.col("src") == F.col("dst"))).alias("self_loops"),
        count_if(ok & ~known).alias("dangling"),
        count_if(~F.col("status").isin("ok", "blank")).alias("malformed"),
        count_if(F.col("status") == "blank").alias("blank"))
    article_counts = articles.agg(
        count_if(F.col("status") == "one_field").alias("malformed"),
        count_if(F.col("status") == "blank").alias("blank"))
    pairs = cut_lineage(links.where(known).groupBy("src", "dst")
                        .agg(F.count(F.lit(1)).alias("n")))
    pair_count = pairs.agg(F.count(F.lit(1)).alias("distinct_pairs"))
    ends = pairs.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("o"),
                     F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"),
                     F.lit(1).alias("i")))).alias("e")).select("e.*")
    touched = ends.groupBy("id").agg(F.max("o").alias("o"),
                                     F.max("i").alias("i"))
    # o / i: the vertex has an out- / in-edge; NULL when no edge touches it.
    per_vertex = ids.select("id").join(touched, "id", "left").agg(
        F.count(F.lit(1)).alias("vertices"),
        count_if((F.col("o") == 0) & (F.col("i") == 1)).alias("sinks"),
        count_if(F.col("o").isNull()).alias("isolated"))
    return combine_rows(
        [per_vertex, line_counts, article_counts, pair_count],
        ["vertices", "edges", "self_loops", "distinct_pairs", "sinks",
         "isolated", "dangling", "malformed", "blank"])


def combine_rows(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into a single row.

    Each part is padded with NULLs for the others, the parts are unioned and
    summed; no join between the parts is needed.
    """
    padded = [p.select(*[(F.col(c) if c in p.columns else F.lit(None))
                         .cast("bigint").alias(c) for c in columns])
              for p in parts]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                       for c in columns])


def pagerank_articles(spark: SparkSession, folder: str,
                      iterations: int = 11,
                      reset_prob: float = DEFAULT_RESET) -> DataFrame:
    """Scaled PageRank of every article after a fixed number of rounds."""
    return pagerank(article_graph(spark, folder), iterations,
                    reset_prob).select("id", "name", "pagerank")


def pagerank_articles_raw(spark: SparkSession, folder: str,
                          iterations: int = 11,
                          reset_prob: float = DEFAULT_RESET) -> DataFrame:
    """The same PageRank without the final scaling."""
    return pagerank(article_graph(spark, folder), iterations, reset_prob,
                    normalize=False).select("id", "name", "pagerank")


def top_ranked_articles(spark: SparkSession, folder: str,
                        k: int = 10) -> DataFrame:
    """The ``k`` most central articles."""
    return top_ranked(pagerank_articles(spark, folder), k, extra=["name"])


def top_articles_with_degrees(spark: SparkSession, folder: str,
                              k: int = 10) -> DataFrame:
    """Top articles with their in- and out-degrees."""
    g = article_graph(spark, folder)
    g = Graph(g.vertices, materialize(g.edges.select("src", "dst"), "links"))
    top = cut_lineage(top_ranked(pagerank(g).select("id", "name", "pagerank"),
                                 k, extra=["name"]))
    # At most k ids: broadcast them and count only the edges that touch them.
    top_ids = F.broadcast(top.select("id"))
    touching = g.edges.join(top_ids.select(F.col("id").alias("src")), "src",
                            "left_semi").select(F.col("src").alias("id"))
    outs = touching.groupBy("id").agg(F.count(F.lit(1)).alias("out_degree"))
    ins = (g.edges.join(top_ids.select(F.col("id").alias("dst")), "dst",
                        "left_semi")
           .groupBy(F.col("dst").alias("id"))
           .agg(F.count(F.lit(1)).alias("in_degree")))
    return (top.join(ins, "id", "left").join(outs, "id", "left")
            .select("position", "id", "name", "pagerank",
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def rank_stabilization(spark: SparkSession, folder: str, k: int = 10,
                       max_iter: int = 19) -> DataFrame:
    """Settled round count, whether it converged, and that round's top ``k``."""
    g = article_graph(spark, folder)
    settled = _settle(g, k, max_iter)
    return _settled_rows(settled, g.vertices)


def _settled_rows(settled, vertices: DataFrame) -> DataFrame:
    return (settled.top.join(vertices, "id")
            .select(F.lit(settled.iterations).cast("int").alias("iterations"),
                    F.lit(settled.converged).alias("converged"),
                    "position", "id", "name", "pagerank"))


def damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled ranks of every article for damping 0.70 to 0.95."""
    return _sweep(article_graph(spark, folder))


def rank_distribution_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and normalised population stddev per damping value."""
    return distribution_stats(damping_sweep(spark, folder))


def sweep_top_ranked(spark: SparkSession, folder: str,
                     k: int = 10) -> DataFrame:
    """The ``k`` top articles of every damping value."""
    return top_per_group(damping_sweep(spark, folder), "damping", k)


def pagerank_round_deltas(spark: SparkSession, folder: str,
                          rounds: int = 19) -> DataFrame:
    """Per round: L1 and largest rank change and total of unscaled ranks."""
    stats = round_deltas(article_graph(spark, folder), rounds)
    return spark.createDataFrame(
        [(s.round, s.l1_change, s.max_change, s.total) for s in stats],
        "round int, l1_change double, max_change double, total double")


def pagerank_to_tolerance(spark: SparkSession, folder: str,
                          tol: float = 1e-6,
                          max_rounds: int = 200) -> DataFrame:
    """Ranks run to a tolerance, with the rounds needed and whether it converged."""
    ranks, rounds, converged = _to_tol(article_graph(spark, folder),
                                       tol=tol, max_rounds=max_rounds)
    return ranks.select("id", "pagerank",
                        F.lit(rounds).cast("int").alias("rounds"),
                        F.lit(converged).alias("converged"))


def article_link_analysis(spark: SparkSession, folder: str,
                          output: str | None = None, k: int = 10,
                          max_iter: int = 19,
                          dampings: tuple[float, ...] = SWEEP_DAMPINGS,
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole analysis: settle the top ``k``, sweep damping, summarise.

    Returns ``(stats, settled top k, sweep)``.  When ``output`` is given the
    quarantined lines, the settled top k and one rank distribution per
    damping value are written below it.
    """
    g = article_graph(spark, folder)
    settled, sweep = run_analysis(g, k, max_iter, dampings=dampings)
    top = _settled_rows(settled, g.vertices)
    if output:
        base = output.rstrip("/")
        writes = [
            lambda: malformed_article_lines(spark, folder).write.mode(
                "overwrite").parquet(f"{base}/quarantine/article_lines"),
            lambda: malformed_link_lines(spark, folder).write.mode(
                "overwrite").parquet(f"{base}/quarantine/link_lines"),
            lambda: top.write.mode("overwrite").parquet(f"{base}/settled_top"),
            lambda: write_rank_distributions_to(sweep,
                                                f"{base}/distributions"),
        ]
        # Independent outputs: submitted together, their jobs share the
        # cluster instead of running one after another.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for future in [pool.submit(w) for w in writes]:
                future.result()
    return distribution_stats(sweep), top, sweep


def settled_top_by_damping(spark: SparkSession, folder: str) -> DataFrame:
    """Per damping value, the round at which the top 10 settles, and the top.

    Shows whether a round count that is enough for the usual damping value is
    also enough for the others.
    """
    g = article_graph(spark, folder)
    return settled_tops(g).join(g.vertices, "id").select(
        "damping", "iterations", "converged", "position", "id", "name",
        "pagerank")


def write_rank_distributions(spark: SparkSession, folder: str,
                             output: str | None = None) -> DataFrame:
    """Write the damping sweep as one rank list per damping value."""
    target = output or scratch_dir(spark, "distributions")
    return write_rank_distributions_to(damping_sweep(spark, folder), target)


def article_link_analysis_job(spark: SparkSession, folder: str,
                              output: str | None = None) -> DataFrame:
    """The whole analysis; returns the per-damping statistics."""
    target = output or scratch_dir(spark, "link-analysis")
    stats, _top, _sweep = article_link_analysis(spark, folder, target)
    return stats


def article_ingest_job(spark: SparkSession, folder: str,
                       output: str | None = None) -> DataFrame:
    """Load article lines into an id-keyed table, latest line winning.

    Malformed lines are added to ``output/quarantine``.  The table is merged with
    what ``output/articles`` already holds, so re-running on the same lines
    or on lines already loaded leaves it unchanged.
    """
    target = output or scratch_dir(spark, "article-ingest")
    classified = classify_vertex_lines(article_lines(spark, folder))
    append_new(spark, malformed_lines(classified),
               f"{target}/quarantine/article_lines", "line_id")
    rows = (classified.where(F.col("status") == "ok")
            .select("id", "name", "line_id"))
    return upsert_latest(spark, rows, f"{target}/articles", "id", "line_id")


def link_ingest_job(spark: SparkSession, folder: str,
                    output: str | None = None) -> DataFrame:
    """Load valid links between known articles into an edge table.

    Malformed lines and links with an unknown endpoint are set aside below
    ``output/quarantine``, which keeps what earlier loads put there.  Lines
    already in ``output/links`` (same ``line_id``) are not loaded again.
    """
    target = output or scratch_dir(spark, "link-ingest")
    classified = classify_edge_lines(link_lines(spark, folder))
    append_new(spark, malformed_lines(classified),
               f"{target}/quarantine/link_lines", "line_id")
    vertices = article_vertices(spark, folder)
    valid = classified.where(F.col("status") == "ok").select(
        "line_id", "src", "dst")
    known, dangling = split_by_endpoints(vertices, valid)
    append_new(spark, dangling, f"{target}/quarantine/dangling_links", "line_id")
    return append_new(spark, known, f"{target}/links", "line_id")


def approx_distinct_linkers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct linking articles per linked article.

    One mergeable sketch per target, built map-side, so a hub never ships its
    distinct sources.  Small counts are exact; with 2^14 registers the error
    of large ones is below one percent.
    """
    return (link_graph_edges(spark, folder).groupBy(F.col("dst").alias("id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", 14))
                 .alias("distinct_sources")))


def approx_pagerank_sampled(spark: SparkSession, folder: str,
                            walks: int = 32) -> DataFrame:
    """PageRank of the articles estimated from random walks."""
    g = article_graph(spark, folder)
    ranks = sampled_pagerank(g, walks=walks)
    return g.vertices.join(ranks, "id").select("id", "name", "pagerank")
