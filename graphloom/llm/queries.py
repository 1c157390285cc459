"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, folder)``.  The folder holds Parquet tables:
``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality,
toxic)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)``,
``embeddings(vec_id, embedding)`` and ``conversations(conv_id, turn, role, text)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (
    archive, decontaminate, line_rules, packing, quality, repeated_text,
    simhash, toxicity, url_reputation, whitening, word_windows)
from graphloom.session import scratch_dir
from graphloom.sources.tables import read_table


def vocabulary(folder: str | None = None) -> bytes:
    """The BPE rank file of ``folder``, by default of ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.contained_items(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(
        read_table(spark, folder, "documents")).select(
        "doc_id", simhash.fingerprint_hex(F.col("fingerprint"))
        .alias("fingerprint"), "component_id", "links")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).withColumn(
        "kept", F.col("quality") >= 0.5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing long repeated byte strings leaves of every document."""
    return repeated_text.cut_summary(repeated_text.remove_repeats(
        read_table(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and host reputation."""
    pages = read_table(spark, folder, "pages")
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenised document in sequences of fixed length."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  vocabulary())


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return line_rules.judge_documents(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read the records back."""
    place = scratch_dir(spark, "archive")
    archive.write_archive(read_table(spark, folder, "pages"), place)
    return archive.read_archive(spark, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated sequences of twenty words leaves of every document."""
    return word_windows.remove_repeated_windows(
        read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"))
