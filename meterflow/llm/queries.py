"""Corpus jobs over the tables of one folder: each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    decontamination,
    html_extraction,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_files,
    tokenizer_alignment,
    url_filter,
    whitening,
)
from meterflow.llm import near_duplicates as simhash
from meterflow.sources.workspace import workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of passages of three or more lines."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


#: Labelled documents that quality rules are learned from, at most.
MAX_LABELLED = 20_000


def quality_judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their statistics, ``base_failed``, and ``rule``: the learned rule that rejects them, or 0."""
    known = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).alias("bad"))
    some = known.orderBy(F.xxhash64("_labelled"), "_labelled").limit(MAX_LABELLED)
    sample = docs.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("_labelled"))
    rules = quality_rules.learn_rules(quality_rules.with_statistics(sample))
    judged = quality_rules.with_statistics(docs)
    s = F.col("statistics")
    failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    return judged.withColumn("base_failed", failed).withColumn("rule", quality_rules.decision(rules))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents fixed limits and learned rules keep, with the counts they rest on."""
    judged = quality_judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    counts = [F.col(f"statistics.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_sequences(read_table(spark, folder, "documents"), default_tokenizer())
    length = (F.octet_length("tokens") / 4).cast("bigint")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    found = decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_hits").alias("hit")).select("doc_id", "hit.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of_kind, ("assign", "access", "hex")),
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("secrets")).alias("spans"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read every document back from them."""
    out = workspace(spark, "token_files", uuid.uuid4().hex)
    token_files.write_token_files(read_table(spark, folder, "documents"), out, default_tokenizer())
    back = token_files.read_token_files(spark, out)
    return back.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


URL_RULES = [
    url_filter.UrlRule(False, "net", "/"),
    url_filter.UrlRule(True, "example.net", "/en/"),
    url_filter.UrlRule(False, "example.com", "/de/"),
    url_filter.UrlRule(True, "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = html_extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is to a model of four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda d: F.crc32(d.cast("string").cast("binary")) % 5 == 1
    model = language_model.train(docs.where(~held_out(F.col("doc_id"))))
    scores = language_model.score(docs, model)
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, by trees that learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_classifier.learn_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = tokenizer_alignment.align_tokenizers(read_table(spark, folder, "documents"), default_tokenizer(), pieces, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
