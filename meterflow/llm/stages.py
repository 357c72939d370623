"""Stages of the corpus pipeline: each takes (spark, documents, tables folder) and returns what goes on.

All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.decontamination import find_benchmark_items
from meterflow.llm.line_dedup import dedup_lines
from meterflow.llm.near_duplicates import near_duplicates
from meterflow.llm.packing import pack_sequences
from meterflow.llm.queries import default_tokenizer, quality_judged, read_table
from meterflow.sources.workspace import ensure_checkpoint_dir


def _with_own_names(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, whatever columns it adds: those of ``docs`` have other names meanwhile."""
    names = {c: c if c in ("doc_id", "text") else f"column {k}" for k, c in enumerate(docs.columns)}
    kept = judge(docs.select([F.col(f"`{c}`").alias(other) for c, other in names.items()]))
    return kept.select([F.col(f"`{other}`").alias(c) for c, other in names.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither the fixed limits nor a learned rule rejects."""
    labels = read_table(spark, folder, "labels")
    return _with_own_names(docs, lambda rows: quality_judged(rows, labels).where(~F.col("base_failed") & (F.col("rule") == 0)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; those that consist of such copies only are dropped."""
    cut = dedup_lines(docs)
    left = (F.col("n_removed_lines") == 0) | (F.trim("text") != "")
    texts = cut.where(left).select(docs.columns)
    return texts.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else texts


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest id of each group of near-duplicates, and of equal ids the first.

    Of repeated rows one stays, and so does a text of its own that shares its id with a copy.
    """
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).checkpoint()
    groups = near_duplicates(rows.select("row", "doc.text"), id_column="row").join(rows.select("row", "doc.doc_id"), "row")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = groups.groupBy("component_id").agg(F.min(place).alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return _with_own_names(docs, lambda rows: find_benchmark_items(rows, items).where(F.size("benchmark_hits") == 0))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their tokens and place in training sequences."""
    return pack_sequences(docs, default_tokenizer())
