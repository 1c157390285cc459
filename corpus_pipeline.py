"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``, with the documents and texts that
the next stage should work on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    decontaminate, packing, quality, repeated_text, simhash)
from graphloom.llm.queries import vocabulary
from graphloom.session import materialize
from graphloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str
                        ) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str
                           ) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id are grouped like all others and stay where their
    group has no document with an id.  Of equal rows one is kept.  Rows with one
    id but different texts are judged as different documents.
    """
    # Ids can be missing or repeated, so a hash of id and text names a document.
    key = "_key"
    while key in map(str.lower, docs.columns):      # further columns are kept
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(
        keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), "component_id")
    ids = keyed.groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    # Merge joins: both sides have a row per document, too many for the driver.
    first = groups.join(ids.hint("merge"), key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("least")
              ).select(F.col(f"least.{key}").alias(key))
    return keyed.join(first.hint("merge"), key, "left_semi").dropDuplicates(
        [key]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str
                          ) -> DataFrame:
    """Cut passages that an earlier document has; drop emptied documents."""
    return repeated_text.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str
                         ) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.without_contaminated(
        docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str
                   ) -> DataFrame:
    """Place the tokenised documents in sequences of fixed length."""
    return packing.pack_documents(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
