import math
import re
from collections import Counter

import numpy as np
from corpora import SCHEMA, documents, sentences
from meterflow.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lower), None]


def test_filter_gives_levels_back():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 4000).astype(np.uint64)
    levels = lm.level(rng.integers(1, 5000, 4000))
    own = lm.CountFilter(np.zeros(1 << 16, np.uint8), 4)
    for k in range(1, levels.max() + 1):
        own.add(hashes[levels >= k], np.full((levels >= k).sum(), k))
    found = own.levels(hashes)
    assert (found >= levels).all() and (found == levels).mean() > 0.9
    counts = np.arange(1, 10_000)
    assert (np.abs(np.log2(lm.typical(lm.level(counts)) / counts)) < 0.51).all()


def test_base_score_is_exact_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "_FREQUENT", 0.002)  # so that some words are looked up by a join
    rows = documents(n=60)
    learned = [r for r in rows if (r[0] or 0) % 4]
    model = lm.train(spark.createDataFrame(learned, SCHEMA))
    counts = Counter(t for r in learned for t in tokens(r[1]))
    n = sum(counts.values())
    assert (model.n_tokens, model.n_words) == (n, len(counts))
    got = lm.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    total = n + 0.5 * (len(counts) + 1)
    key = lambda k, text: (k, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), round(sum(math.log10((counts[t] + 0.5) / total) for t in tokens(text)), 6))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == Counter(key(r[0], r[1]) for r in rows)


def test_pairs_help_on_texts_not_seen(spark):
    lines = sentences(3, 80)
    make = lambda seed: " ".join(lines[(seed * 7 + j * (seed % 5 + 1)) % 80] for j in range(12))
    rows = [(k, make(k), "s") for k in range(200)]
    model = lm.train(spark.createDataFrame(rows[:150], SCHEMA), strength=5.0)
    got = lm.score(spark.createDataFrame(rows[150:], SCHEMA), model).collect()
    assert sum(r.score for r in got) > 0.7 * sum(r.base_score for r in got)
    words, one = lm.Words(), model.log_probability
    assert one(words.tokens("")).shape == (1,) and (one(words.tokens("never seen words")) < 0).all()


def test_every_pair_counts_however_little_a_worker_holds(spark):
    rows = documents(n=60)
    docs = spark.createDataFrame(rows, SCHEMA)
    whole, small = lm.train(docs), lm.train(docs, filter_bytes=1 << 14)
    assert len(whole.passes) == 1 < len(small.passes)
    key = lambda model: Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in lm.score(docs, model).collect())
    assert key(whole) == key(small)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = lm.train(none)
    assert lm.score(none, model).count() == 0
    assert lm.score(spark.createDataFrame([(1, None, None)], SCHEMA), model).first().n_known == 0
