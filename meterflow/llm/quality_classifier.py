"""A classifier of document quality: boosted trees over statistics of the text.

Trees are grown on histograms of binned statistics, each tree on what the ones
before it still get wrong. The finished model is a few flat arrays, so scoring a
batch of texts is a short series of numpy look-ups, whatever the number of trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are counted by kind. Bytes that belong to none are letters of other alphabets.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\r\x0b\x0c",
    "lines": b"\n",
    "stops": b".,;:",
    "calls": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "brackets": b"()[]\"'-",
}
_PATTERNS = ("words", "word_length", "distinct_words", "commonest_word", "distinct_pairs", "distinct_lines", "line_words")
#: The kind of every byte, counted from 1.
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[list(_bytes)] = _number
STATISTICS = ("length", *KINDS, *_PATTERNS)


def _patterns(text: str) -> tuple[float, ...]:
    """How long words and lines are, and how often they repeat."""
    words = text.split()
    if not words:
        return (0.0,) * len(_PATTERNS)
    n, distinct = len(words), set(words)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    common = max(map(words.count, distinct)) if len(distinct) < 8 else np.unique(np.fromiter(map(hash, words), np.int64, n), return_counts=True)[1].max()
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    return np.log1p(n), sum(map(len, words)) / n, len(distinct) / n, common / n, pairs, len(set(lines)) / len(lines), n / len(lines)


def text_statistics(texts: list[str]) -> np.ndarray:
    """A row of ``STATISTICS`` for every text: shares and means, and the logarithm of its length."""
    held = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(t) for t in held], np.int64)
    out = np.zeros((len(texts), len(STATISTICS)))
    out[:, 0] = np.log1p(sizes)
    full = np.flatnonzero(sizes)
    if len(full):
        data = np.frombuffer(b"".join(held), np.uint8)
        own = np.repeat(np.arange(0, 16 * len(full), 16, np.int64), sizes[full]) + _KIND[data]
        counts = np.bincount(own, minlength=16 * len(full)).reshape(-1, 16)
        out[full, 1 : 1 + len(KINDS)] = counts[:, 1 : 1 + len(KINDS)] / sizes[full, None]
    out[:, 1 + len(KINDS) :] = [_patterns(t) for t in texts]
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, flattened: node k leads to nodes 2k + 1 and 2k + 2.

    ``features`` and ``thresholds`` have a row of inner nodes for each tree,
    ``values`` one of leaves. A value above the threshold goes right.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for every row."""
        rows, out = np.arange(len(x)), np.full(len(x), self.base)
        depth = int(np.log2(self.values.shape[1])) if len(self.values) else 0
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 2.0, damping: float = 1.0
) -> BoostedTrees:
    """Boosted trees for labels ``y`` of 0 and 1 given the statistics ``x``.

    A split needs ``least`` weight (that of four undecided rows is one) on both sides; ``damping`` pulls
    leaves of few rows towards 0. Of equally good splits the first wins, so
    the same rows in the same order give the same trees. Without rows every score is 0.5; with labels of
    one kind only, it is close to that label.
    """
    inner, n_features = 2**depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(np.ascontiguousarray(cuts[:, f]), x[:, f]) for f in range(n_features)], 1)
    cells = binned + np.arange(n_features) * bins
    margin, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + cells).ravel()
            sums = [np.bincount(at, np.repeat(w, n_features), wide * n_features * bins).reshape(wide, n_features, bins) for w in (slope, weight)]
            left = [s.cumsum(2)[:, :, :-1] for s in sums]
            total = [s.sum(2, keepdims=True) for s in sums]
            worth = lambda g, h: g * g / (h + damping)
            gain = worth(*left) + worth(total[0] - left[0], total[1] - left[1]) - worth(*total)
            gain[(left[1] < least) | (total[1] - left[1] < least)] = 0
            best = gain.reshape(wide, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(wide, -1).max(1) > 1e-9):
                feature[first + k], cut[first + k] = divmod(int(best[k]), bins - 1)
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + damping)
        margin += value[leaf]
        threshold = np.where(np.isinf(cut), np.inf, cuts[np.where(np.isinf(cut), 0, cut).astype(int), feature])
        grown.append((feature, threshold, value))
    return BoostedTrees(base, *map(np.stack, zip(*grown)))


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> BoostedTrees:
    """A model of the column ``quality`` (0 or 1) of ``labels``, which share ``id_column`` with ``docs``.

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their id; larger corpora
    don't need more for a few statistics. Only their statistics
    reach the driver. Rows without a label or without an id are left out; a repeated row counts again.
    """
    known = labels.where(F.col("quality").isNotNull()).select(F.col(id_column).alias("_id"), F.col("quality").cast("int").alias("_quality"))
    some = known.where("_id IS NOT NULL").orderBy(F.xxhash64("_id"), "_id", "_quality").limit(max_labelled)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(some), "_id")
    table = rows.select("_id", "_quality", _statistics_of(F.col("_text")).alias("x")).toPandas()
    if not len(table):
        return fit_trees(np.zeros((0, len(STATISTICS))), np.zeros(0))
    x = np.stack(table["x"].to_numpy())
    order = np.lexsort([*x.T, table["_quality"], table["_id"]])
    return fit_trees(x[order], table["_quality"].to_numpy(float)[order])


def _statistics_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts.to_pylist())), pa.list_(pa.float64()))

    return statistics(F.coalesce(text.cast("string"), F.lit("")))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Probability that a text has label 1. A null text counts as empty; empty texts have a score like others."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [model.score(text_statistics(texts.slice(k, 500).to_pylist())) for k in range(0, len(texts), 500)]
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(F.coalesce(text.cast("string"), F.lit("")))
