"""Scoring texts with a bigram model whose counts live in a Bloom filter.

Counts are rounded down to powers of the square root of two. An n-gram of level q is put
into the filter q times, once with every number from 1 to q, so that probing
1, 2, ... until one is missing gives its level back. The filter has room for
all n-grams; it can only overstate a count, and seldom does.

A text's probability is a product over its words in which each factor needs the
counts of one word and of the pair it ends. Both lie in the same class, told by
the word's hash. A filter too large for a worker is therefore used in several
passes over the texts, some classes at a time, whose results add up.

Exact word counts, which don't fit on a worker for a large corpus, are used
through a join. Only words frequent enough that there can't be many go to
the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir

END = 1
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_LEVEL = np.uint64(0xC2B2AE3D27D4EB4F)
_PROBES = 4
_BITS_PER_KEY = 10
_CLASSES = 256
_CLASS_BITS = np.uint64((_CLASSES - 1) << 8)
_BUFFER = 2_000_000
#: Words with at least this share of all tokens have exact counts on every worker: a million at most.
_FREQUENT = 1e-6


class Words:
    """Hashes of a text's words: runs of bytes other than ASCII white space, A-Z in lower case."""

    def __init__(self, most: int = 400_000):
        self.most, self.known = most, {}

    def tokens(self, text: str | None) -> np.ndarray:
        words, known = (text or "").encode().lower().split(), self.known
        if len(known) > self.most:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w) | 2  # never END
        return np.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.uint64(END))


def pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for every token with the one before it, of the token's class; a text begins after an end."""
    before = np.concatenate([[np.uint64(END)], tokens[:-1]])
    return _mixed(before * _PAIR + tokens) & ~_CLASS_BITS | tokens & _CLASS_BITS


def _class(hashes: np.ndarray) -> np.ndarray:
    return ((hashes & _CLASS_BITS) >> np.uint64(8)).astype(np.int64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _LEVEL
    return h ^ (h >> np.uint64(29))


def level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64)


def typical(levels: np.ndarray) -> np.ndarray:
    """The middle count of a level; 0 for level 0."""
    low = 2.0 ** ((levels - 1) / 2)
    return np.where(levels > 0, np.where(low < 2, np.round(low), low * 2**0.25), 0.0)


class CountFilter:
    """Bloom filter of count levels in ``segments``, told by an n-gram's hash.

    ``sizes`` has the bytes of every segment's classes from ``first`` on; without it,
    segments are equal and have one class for all.
    """

    def __init__(self, bits: np.ndarray, segments: int, sizes: np.ndarray | None = None, first: int = 0):
        self.bits, self.segments, self.first = bits, segments, first
        sizes = np.full((segments, 1), len(bits) // segments) if sizes is None else sizes.reshape(segments, -1)
        self.classes = sizes.shape[1]
        self.sizes = sizes.ravel().astype(np.uint64) * np.uint64(8)
        self.starts = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes

    @staticmethod
    def segment(hashes: np.ndarray, segments: int) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the filter is the one for these n-grams' classes."""
        own = _class(hashes) - self.first
        return (own >= 0) & (own < self.classes)

    def places(self, hashes: np.ndarray, levels: np.ndarray) -> Iterator[np.ndarray]:
        cell = self.segment(hashes, self.segments) * self.classes
        if self.classes > 1:
            cell += _class(hashes) - self.first
        start, size = self.starts[cell], self.sizes[cell]
        h = _mixed(hashes + levels.astype(np.uint64) * _LEVEL)
        step = (h >> np.uint64(33)) | np.uint64(1)
        for k in range(_PROBES):
            yield start + (h + np.uint64(k) * step) % size

    def add(self, hashes: np.ndarray, levels: np.ndarray) -> None:
        for place in self.places(hashes, levels):
            np.bitwise_or.at(self.bits, (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        while len(left):
            own = hashes[left]
            held = np.ones(len(left), bool)
            for place in self.places(own, found[left] + 1):
                held &= self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            left = left[held]
            found[left] += 1
        return found


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(hashes, return_inverse=True)
    return unique, np.bincount(at, weights=counts, minlength=len(unique)).astype(np.int64)


@dataclass(frozen=True)
class Totals:
    """What a model needs besides the counts of single n-grams."""

    n_tokens: int
    n_words: int
    strength: float

    def log_probability(self, own: CountFilter, tokens: np.ndarray) -> np.ndarray:
        """Every token's part in its text's log10 probability; 0 for tokens of classes that ``own`` is not for.

        A pair's probability is divided by the count of its first word. That
        divisor is put with the first word's own part: over a text and its end, the
        words before are the same as the words.
        """
        out, at = np.zeros(len(tokens)), np.flatnonzero(own.holds(tokens))
        words, back = np.unique(tokens[at], return_inverse=True)
        single = typical(own.levels(words))
        share = (single + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        # A pair can't be more frequent than its word.
        both = np.minimum(typical(own.levels(pairs(tokens)[at])), single[back])
        out[at] = np.log10((both + self.strength * share[back]) / (single[back] + self.strength))
        return out


@dataclass
class LanguageModel:
    """Counts of a corpus: ``parts`` of a filter with all n-grams, and ``words`` (word, n) with exact counts.

    ``passes`` are the ranges of classes that workers hold at a time.
    """

    parts: DataFrame
    passes: list[tuple[int, int]]
    segments: int
    words: DataFrame
    totals: Totals

    @property
    def n_tokens(self) -> int:
        return self.totals.n_tokens

    @property
    def n_words(self) -> int:
        return self.totals.n_words

    def filter(self, first: int, end: int) -> CountFilter:
        """The filter of classes ``first`` to ``end``."""
        start = F.coalesce(F.get("ends", F.lit(first - 1)), F.lit(0))
        own = F.substring("bits", (start + 1).cast("int"), (F.col("ends")[end - 1] - start).cast("int"))
        sizes, held = np.ones((self.segments, end - first), np.int64), [b"\0" * (end - first)] * self.segments
        for row in self.parts.select("segment", "ends", own.alias("bits")).toLocalIterator():
            sizes[row.segment] = np.diff([0, *row.ends])[first:end]
            held[row.segment] = row.bits
        return CountFilter(np.frombuffer(b"".join(held), np.uint8), self.segments, sizes, first)

    def log_probability(self, tokens: np.ndarray) -> np.ndarray:
        """Every token's part in its text's log10 probability."""
        return sum(self.totals.log_probability(self.filter(*p), tokens) for p in self.passes)


def _passes(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of classes of at most ``most`` bytes, or one class."""
    out, first = [], 0
    for k in range(1, len(sizes) + 1):
        if k == len(sizes) or sizes[first : k + 1].sum() > most:
            out.append((first, k))
            first = k
    return out


def train(texts: DataFrame, text_column: str = "text", filter_bytes: int = 1 << 27, strength: float = 500.0) -> LanguageModel:
    """Count all words and word pairs of ``texts``.

    The filter grows with them. ``filter_bytes`` is how much of it a worker holds at a time.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    segments = max(64, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, n = Words(), [], 0

        def counted():
            single = np.concatenate(held)
            both = np.concatenate([pairs(t) for t in held])
            for order, hashes in ((1, single), (2, both)):
                unique, counts = np.unique(hashes, return_counts=True)
                segment = CountFilter.segment(unique, segments)
                by = np.argsort(segment, kind="stable")
                ends = np.searchsorted(segment[by], np.arange(segments + 1))
                own = [by[a:b] for a, b in zip(ends, ends[1:])]
                rows = [(k, unique[x].tobytes(), counts[x].astype(np.uint32).tobytes()) for k, x in enumerate(own) if len(x)]
                keys, hashed, numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int32()), pa.array([order] * len(keys), pa.int32()), pa.array(hashed, pa.binary()), pa.array(numbers, pa.binary())],
                    ["segment", "n", "hashes", "counts"],
                )

        for batch in batches:
            for text in batch.column(0):
                held.append(words.tokens(text.as_py()))
                n += len(held[-1])
                if n > _BUFFER:
                    yield from counted()
                    held, n = [], 0
        if held:
            yield from counted()

    def merge(table: pa.Table) -> pa.Table:
        sums = {}
        for order in (1, 2):
            own = table.filter(pa.compute.equal(table["n"], order))
            hashes = np.frombuffer(b"".join(own["hashes"].to_pylist()), np.uint64)
            sums[order] = _summed(hashes, np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint32))
        hashes, levels = np.concatenate([h for h, _ in sums.values()]), level(np.concatenate([c for _, c in sums.values()]))
        needed = np.bincount(_class(hashes), weights=levels, minlength=_CLASSES) * _BITS_PER_KEY
        sizes = np.maximum(1, np.ceil(needed / 8)).astype(np.int64)
        part = CountFilter(np.zeros(sizes.sum(), np.uint8), 1, sizes)
        for k in range(1, int(levels.max(initial=0)) + 1):
            own = hashes[levels >= k]
            part.add(own, np.full(len(own), k))
        words, counts = sums[1]
        return pa.table({
            "segment": pa.array([table["segment"][0].as_py()], pa.int32()), "bits": pa.array([part.bits.tobytes()], pa.binary()),
            "ends": pa.array([np.cumsum(sizes)], pa.list_(pa.int64())),
            "words": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
            "n_tokens": pa.array([int(counts.sum())], pa.int64()), "n_words": pa.array([len(words)], pa.int64()),
        })

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column(0), batch.column(1)):
                columns = [pa.array(np.frombuffer(x.as_py(), np.int64)) for x in (words, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    counted = texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "segment int, n int, hashes binary, counts binary")
    merged = counted.groupBy("segment").applyInArrow(
        merge, "segment int, bits binary, ends array<bigint>, words binary, counts binary, n_tokens bigint, n_words bigint"
    ).checkpoint()
    total = merged.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    sizes = np.zeros(_CLASSES, np.int64)
    for row in merged.select("ends").toLocalIterator():
        sizes += np.diff([0, *row.ends])
    words = merged.select("words", "counts").mapInArrow(unpack, "word bigint, n bigint")
    parts = merged.select("segment", "ends", "bits")
    return LanguageModel(parts, _passes(sizes, filter_bytes), segments, words, Totals(total[0] or 0, total[1] or 0, strength))


def _with_other_passes(first: DataFrame, rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``first`` with what all passes but the first add to ``score``."""
    totals, added = model.totals, []
    for classes in model.passes[1:]:
        held = rows.sparkSession.sparkContext.broadcast(model.filter(*classes))

        def more(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            own, words, number = held.value, Words(), TaskContext.get().partitionId() << 33
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    tokens = [words.tokens(t.as_py()) for t in batch.column(1).slice(at, 200)]
                    sizes = np.array([len(t) for t in tokens])
                    value = np.add.reduceat(totals.log_probability(own, np.concatenate(tokens)), np.cumsum(sizes) - sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + len(tokens))), pa.array(value)], ["row", "added"])
                    number += len(tokens)

        added.append(rows.mapInArrow(more, "row bigint, added double").checkpoint())
        held.unpersist()
    sums = reduce(DataFrame.unionAll, added).groupBy("row").agg(F.sum("added").alias("added"))
    return first.join(sums, "row").withColumn("score", F.col("score") + F.col("added")).drop("added")


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, n_tokens, n_known, base_score and score.

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` that by exact word frequencies alone, with half a count
    added to each. A null text is an empty one. Rows are documents of their
    own, whatever their ids.
    """
    spark = docs.sparkSession
    frequent = model.words.where(F.col("n") >= max(1.0, model.n_tokens * _FREQUENT)).toPandas()  # a million rows at most
    frequent = frequent.sort_values("word")
    known, counts = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    total = model.n_tokens + 0.5 * (model.n_words + 1)
    totals = model.totals
    held = spark.sparkContext.broadcast((model.filter(*model.passes[0]), known, counts))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if len(model.passes) > 1:
        rows = rows.checkpoint()  # so that every pass numbers the rows alike

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known, counts = held.value
        words, number = Words(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                tokens = [words.tokens(t.as_py()) for t in part.column(1)]
                sizes = np.array([len(t) for t in tokens])
                starts = np.cumsum(sizes) - sizes
                flat = np.concatenate(tokens)  # a text follows an end here too
                value = np.add.reduceat(totals.log_probability(own, flat), starts)
                signed = flat.view(np.int64)
                place = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
                is_frequent = known[place] == signed if len(known) else np.zeros(len(flat), bool)
                n = np.where(is_frequent, counts[place], 0) if len(known) else np.zeros(len(flat))
                base = np.add.reduceat(np.where(is_frequent, np.log10((n + 0.5) / total), 0.0), starts)
                rare = np.split(signed, starts[1:])
                others = [r[~f] for r, f in zip(rare, np.split(is_frequent, starts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + len(tokens))), part.column(0), pa.array(sizes.astype(np.int64)),
                     pa.array(value), pa.array(base), pa.array(np.add.reduceat(is_frequent.astype(np.int64), starts)), pa.array(others, pa.list_(pa.int64()))],
                    ["row", "id", "n_tokens", "score", "base", "known", "rare"],
                )
                number += len(tokens)

    id_type = rows.schema["id"].dataType.simpleString()
    first = rows.mapInArrow(
        scored, f"row bigint, id {id_type}, n_tokens bigint, score double, base double, known bigint, rare array<bigint>"
    ).checkpoint()
    held.unpersist()
    if len(model.passes) > 1:
        first = _with_other_passes(first, rows, model)
    looked_up = first.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
    log: Column = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total))
    rest = looked_up.groupBy("row").agg(F.sum(log).alias("rest"), F.count("n").alias("more"))
    return first.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score",
    )
