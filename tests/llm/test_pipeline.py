import random

import corpus_pipeline
import pytest
from corpora import sentences
from meterflow.llm import stages
from meterflow.llm.near_duplicates import fingerprint
from pyspark.sql import functions as F


@pytest.fixture
def folder(spark, scratch_dir):
    """Tables with documents of every kind that a stage should drop or cut; made up for the test."""
    rng, rows = random.Random(6), []
    text = lambda seed, n=14: "\n".join(sentences(seed, n, 3000))
    rows += [(k, text(k), "en", "s", 0) for k in range(80)]
    rows += [(100 + k, text(100 + k).upper().replace(" ", " $$ "), "en", "s", 0) for k in range(60)]
    for k in range(5):  # near copies: one word changed
        words = text(k).replace("\n", " ").split()
        rows.append((200 + k, " ".join(words), "en", "s", 0))
        words[rng.randrange(len(words))] = "changed"
        rows.append((210 + k, " ".join(words), "en", "s", 0))
    item = " ".join(sentences(999, 4, 3000))
    rows += [(300 + k, f"{text(300 + k)} {item} {text(310 + k)}", "en", "s", 0) for k in range(4)]
    passage = text(888, 5)
    rows += [(400 + k, f"{text(400 + k)}\n{passage}\n{text(410 + k)}", "en", "s", 0) for k in range(6)]
    rows += [(500, None, None, None, None), (501, "", "en", "s", 0)]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(r[0], int(not 100 <= r[0] < 160), 0) for r in rows if r[0] % 2], "doc_id long, quality int, toxic int", "labels")
    write([(1, item), (2, None)], "item_id long, text string", "benchmark")
    return scratch_dir


def test_each_stage_takes_effect_and_clean_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, lines, copies, leaks, packed = kept
    clean = set(range(80)) | set(range(400, 406))
    assert not quality & (set(range(100, 160)) | {500, 501})
    assert all(len(clean & ids) >= len(clean) - 4 for ids in kept)
    prints = {r.doc_id: fingerprint(r.text, 4) & (2**64 - 1) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    far = {210 + k for k in range(5) if (prints[k] ^ prints[210 + k]).bit_count() > 4}
    assert copies & set(range(200, 215)) == far and len(far) < 5
    assert leaks == copies - set(range(300, 304)) == packed


def test_documents_keep_their_columns_and_run_gives_pieces(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (stages.keep_good_quality, stages.cut_repeated_lines, stages.keep_one_of_each_group, stages.drop_benchmark_leaks):
        assert stage(spark, docs, folder).dtypes == docs.dtypes
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.columns == ["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
    assert pieces.select("doc_id").distinct().count() > 70


def test_survivors_are_chosen_by_row_and_columns_keep_their_contents(spark, folder):
    good = ["\n".join(sentences(k, 14, 3000)) for k in (3000, 3001)]
    rows = [(1, good[0], "a"), (1, good[0], "a"), (1, good[1], "b"), (2, good[0], "c"), (None, good[1], "d")]
    names = ("statistics", "features", "rule", "benchmark_hits", "row", "base_failed")
    for name in names:
        docs = spark.createDataFrame(rows, f"doc_id long, text string, {name} string").coalesce(1)
        assert sorted(map(tuple, stages.keep_one_of_each_group(spark, docs, folder).collect())) == [rows[0], rows[2]]
    for stage in (stages.keep_good_quality, stages.drop_benchmark_leaks):
        docs = spark.createDataFrame(rows, "doc_id long, text string, rule string").withColumns({n: F.col("rule") for n in names if n != "rule"})
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns and sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))
