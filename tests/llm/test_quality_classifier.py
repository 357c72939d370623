import random

import numpy as np

from corpora import SCHEMA, documents, sentences
from meterflow.llm import quality_classifier as classifier
from pyspark.sql import functions as F


def test_statistics_of_plain_texts():
    names = classifier.STATISTICS
    good, empty, dull = classifier.text_statistics(["Ab c!\nAb 12", "", "x x x x"])
    got = dict(zip(names, good))
    assert (got["upper"], got["digits"], got["calls"], got["lines"], got["lower"]) == (2 / 11, 2 / 11, 1 / 11, 1 / 11, 3 / 11)
    assert (got["distinct_words"], got["commonest_word"], got["word_length"], got["line_words"]) == (3 / 4, 1 / 2, 2.0, 2.0)
    assert not empty.any()
    assert dict(zip(names, dull))["commonest_word"] == 1


def _plain_margin(model, row):
    """Walks every tree node by node."""
    total = model.base
    for feature, threshold, value in zip(model.features, model.thresholds, model.values):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += value[node - len(feature)]
    return total


def test_trees_learn_what_no_single_threshold_tells():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = classifier.fit_trees(x[:2000], y[:2000])
    score = model.score(x[2000:])
    assert ((score >= 0.5) == y[2000:]).mean() > 0.97
    assert np.allclose(model.margin(x[:50]), [_plain_margin(model, row) for row in x[:50]])


def test_first_tree_splits_where_brute_force_does():
    rng = np.random.default_rng(6)
    x = rng.integers(0, 20, (400, 3)).astype(float)
    y = (x[:, 1] + rng.normal(0, 4, 400) > 11).astype(float)
    model = classifier.fit_trees(x, y, trees=1, depth=1)
    slope, weight = y - (y.sum() + 0.5) / 401, (y.sum() + 0.5) / 401 * (1 - (y.sum() + 0.5) / 401)

    def worth(side):
        return slope[side].sum() ** 2 / (weight * side.sum() + 1)

    gains = {(f, c): worth(x[:, f] <= c) + worth(x[:, f] > c) for f in range(3) for c in range(19)}
    feature, threshold = model.features[0][0], model.thresholds[0][0]
    assert np.isclose(gains[feature, np.floor(threshold)], max(gains.values()))


def test_without_labels_of_both_kinds():
    x = np.zeros((4, 2))
    assert classifier.fit_trees(np.zeros((0, 2)), np.zeros(0)).score(x).tolist() == [0.5] * 4
    assert (classifier.fit_trees(x, np.ones(4)).score(x) > 0.8).all()


def test_scores_of_documents(spark):
    rng = random.Random(2)
    good = [" ".join(sentences(k, 10)) for k in range(200)]
    shout = [" ".join(w.upper() + rng.choice(["!!", "$$"]) for w in text.split()) for text in good[:60]]
    dull = [" ".join(text.split()[:3] * 30) for text in good[:60]]
    rows = [(k, text, "s") for k, text in enumerate(good + shout + dull)]
    labels = [(k, int(k < 200), 0) for k in range(len(rows)) if k % 2] + [(None, 1, 0), (4, None, None), (1, 1, 0)]
    odd = [(1000 + k, *row[1:]) for k, row in enumerate(documents())]
    docs = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("kept"))
    model = classifier.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = docs.select("doc_id", "score", classifier.quality_score(F.col("text"), model).alias("p")).collect()
    assert len(got) == len(rows + odd) and all(0 < r.p < 1 and r.score == "kept" for r in got)
    wrong = [r.doc_id for r in got if r.doc_id < len(rows) and (r.p >= 0.5) != (r.doc_id < 200)]
    assert len(wrong) <= 4
    none = classifier.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.p for r in docs.select(classifier.quality_score(F.col("text"), none).alias("p")).collect()} == {0.5}
    assert docs.limit(0).select(classifier.quality_score(F.col("text"), model)).count() == 0
