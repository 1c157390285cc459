"""The graph model: a vertex DataFrame and an edge DataFrame.

Vertices carry an ``id`` column and any attributes; edges carry ``src`` and
``dst`` and any attributes.  Nothing is collected: every operator returns a
lazy DataFrame and leaves join strategy to Catalyst and adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.session import cut_lineage, materialize

# Largest measured size of a table that joins may broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Per-row overhead added to the measured column bytes of a broadcast row.
ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class Graph:
    """A directed property graph held as two DataFrames."""

    vertices: DataFrame
    edges: DataFrame

    @property
    def ids(self) -> DataFrame:
        return self.vertices.select("id")


def property_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Bind a vertex and an edge table; keep only edges with two known ends.

    Algorithms only ever see edges whose ``src`` and ``dst`` are vertex ids.
    The id table is measured once: if it is small it is broadcast to the
    edges, which are then filtered in place; with a large one the edges are filtered
    by the ids it lacks, as ``known_edges`` does.  A NULL or repeated
    vertex id is an error: every algorithm relies on one row per vertex.
    """
    ids, small = measured_side(vertices.select("id"))
    require_unique_ids(ids)
    return Graph(vertices, _between(ids, small, edges))


def require_unique_ids(vertices: DataFrame) -> None:
    """Raise ``ValueError`` for a NULL id or one that several rows share."""
    bad = (vertices.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("id").isNull() | (F.col("rows") > 1)).limit(1)
           .collect())
    if bad:
        raise ValueError(
            f"vertex id {bad[0]['id']!r} is on {bad[0]['rows']} row(s); ids "
            "must be unique and not NULL")


def total_bytes(df: DataFrame) -> Column:
    """Aggregate: bytes of all rows (strings by their UTF-8 length)."""
    sizes = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row = sum(sizes[1:], sizes[0]) + F.lit(ROW_OVERHEAD_BYTES) if sizes \
        else F.lit(ROW_OVERHEAD_BYTES)
    return F.sum(row)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s rows, measured."""
    return int(df.agg(total_bytes(df)).first()[0] or 0)


def measured_side(df: DataFrame, limit: int | None = None
                  ) -> tuple[DataFrame, bool]:
    """``join_side`` that also tells whether the table is broadcast."""
    df = cut_lineage(df)
    limit = BROADCAST_LIMIT_BYTES if limit is None else limit
    small = measured_bytes(df) <= limit
    return (F.broadcast(df) if small else df), small


def join_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` materialised once and marked for broadcast if it is small.

    The table is checkpointed (so it is computed once however often it is
    joined), its size is measured, and it is broadcast only when that measured
    size is within ``limit``; otherwise joins shuffle both sides and adaptive
    execution splits skewed keys.  Broadcasting a measured side spares the
    large side its shuffle entirely.
    """
    return measured_side(df, limit)[0]


def known_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both vertex ids.

    When the ids are too many to broadcast, and so are those that edges mention but
    the vertices lack, the joins shuffle the edges by endpoint and a hub's edges meet
    in one partition.  Only adaptive execution
    splits it, so the result is then written at once, before a loop that runs
    without adaptive execution can pick the join up.
    """
    return _between(*measured_side(vertices.select("id")), edges)


def _between(ids: DataFrame, small: bool, edges: DataFrame) -> DataFrame:
    if not small:
        unknown, few = unknown_ends(ids, edges)
        if few:
            known = edges.where("src IS NOT NULL AND dst IS NOT NULL")
            for end in ("src", "dst"):
                known = known.join(unknown.withColumnRenamed("id", end), end,
                                   "left_anti")
            return known.select(*edges.columns)
    known = (edges
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .select(*edges.columns))
    return known if small else materialize(known, "known-edges")


def unknown_ends(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, bool]:
    """Ids that edges mention and ``ids`` lacks, and whether they are broadcast.

    Most edges lead to known vertices.  Where the ids are too many to broadcast, the
    missing ones may well be few; then the edges needn't be shuffled, only the
    different ids they mention, which are combined map-side.
    """
    mentioned = edges.select(F.explode(F.array("src", "dst")).alias("id")).where(
        "id IS NOT NULL").distinct()
    return measured_side(mentioned.join(ids, "id", "left_anti"))


def flag_endpoints(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``src_known`` and ``dst_known``: whether ``ids`` has the endpoint.

    With many ids, those that are missing are looked for first.  If they are many
    too, the joined edges are written at once, for the reason given in
    ``known_edges``.
    """
    ids, small = measured_side(ids)
    listed, few = (ids, True) if small else unknown_ends(ids, edges)
    if not few:
        listed = ids
    flagged = edges
    for end in ("src", "dst"):
        flagged = flagged.join(
            listed.select(F.col("id").alias(end),
                          F.lit(True).alias(f"_{end}")), end, "left")

    def known(end: str) -> Column:
        if small or not few:
            return F.col(f"_{end}").isNotNull()
        return F.col(f"_{end}").isNull() & F.col(end).isNotNull()

    flagged = flagged.select(*edges.columns, known("src").alias("src_known"),
                             known("dst").alias("dst_known"))
    return flagged if few else materialize(flagged, "flagged-edges")


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with at least one unknown endpoint, and which end is missing."""
    return split_by_endpoints(vertices, edges)[1]


def split_by_endpoints(vertices: DataFrame, edges: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """``known_edges`` and ``dangling_edges`` from one look-up of the endpoints."""
    flagged = flag_endpoints(edges, vertices.select("id"))
    src_ok, dst_ok = F.col("src_known"), F.col("dst_known")
    known = flagged.where(src_ok & dst_ok).select(*edges.columns)
    return known, (flagged
            .where(~(src_ok & dst_ok))
            .withColumn("missing",
                        F.when(~src_ok & ~dst_ok, "both")
                        .when(~src_ok, "src").otherwise("dst"))
            .select(*edges.columns, "missing"))


def complete_vertices(vertices: DataFrame, edges: DataFrame,
                      defaults: dict[str, Column] | None = None) -> DataFrame:
    """Add every id that only the edges mention, with default attributes.

    Returns the vertex columns plus ``known`` (true for stored vertices).
    Endpoint ids are de-duplicated with an aggregate (map-side combined), so
    a hub endpoint costs one partial row per partition.
    """
    defaults = defaults or {}
    attrs = [c for c in vertices.columns if c != "id"]
    mentioned = (edges.select(F.explode(F.array("src", "dst")).alias("id"))
                 .distinct())
    extra = mentioned.join(join_side(vertices.select("id")), "id",
                           "left_anti")
    fill = [defaults.get(c, F.lit(None)).cast(vertices.schema[c].dataType)
            .alias(c) for c in attrs]
    return (vertices.withColumn("known", F.lit(True))
            .unionByName(extra.select("id", *fill,
                                      F.lit(False).alias("known"))))


def triplets(g: Graph, src_prefix: str = "src_",
             dst_prefix: str = "dst_") -> DataFrame:
    """Each edge with the attributes of both endpoints, flattened.

    Vertex attribute ``a`` appears as ``src_a`` and ``dst_a``.  Only edges
    with two known endpoints appear (inner joins).  The vertex table is
    measured once and broadcast when small, so the edges are not shuffled.
    """
    attrs = [c for c in g.vertices.columns if c != "id"]
    vertices = join_side(g.vertices)
    src_side = vertices.select(
        F.col("id").alias("src"),
        *[F.col(a).alias(src_prefix + a) for a in attrs])
    dst_side = vertices.select(
        F.col("id").alias("dst"),
        *[F.col(a).alias(dst_prefix + a) for a in attrs])
    return g.edges.join(src_side, "src").join(dst_side, "dst")


def display_label(label: Column, vertex_id: Column) -> Column:
    """The stored label, or the id in decimal when the label is NULL."""
    return F.coalesce(label, vertex_id.cast("string"))


def label_vertices(rows: DataFrame, vertices: DataFrame, id_col: str = "id",
                   label_col: str = "label", display: str | None = None
                   ) -> DataFrame:
    """``rows`` with the display label of each vertex id in ``id_col``.

    The label goes to column ``display`` (default ``<id_col>_label``) exactly as
    ``vertices(id, label_col)`` stores it; a vertex without one, and an id that is no
    vertex, show the id itself, and a NULL id gets NULL.  No row is lost or repeated,
    also where ``vertices`` holds copies of a row.  A small vertex table is broadcast,
    so that an id on very many rows is no hot key; with a larger one adaptive
    execution splits it.
    """
    display = display or f"{id_col}_label"
    labels = join_side(vertices.groupBy(F.col("id").alias("_labelled")).agg(
        F.max(label_col).alias("_label")))
    return (rows.join(labels, rows[id_col] == F.col("_labelled"), "left")
            .select(*[rows[c] for c in rows.columns],
                    display_label(F.col("_label"), rows[id_col]).alias(display)))
