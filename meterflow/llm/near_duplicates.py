"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Fingerprints that differ in at most r bits are found without comparing all:
their bits are dealt into partitions with thresholds t whose t + 1 add up to
r + 1, and then two such fingerprints differ in at most t bits in one partition at
least. Correlated bits share a partition, so that the others tell more, and
number and thresholds of partitions are those with the lowest estimated cost,
from the bit counts of all fingerprints. Each fingerprint is probed under its
partition value with every choice of t bits blanked out; those that meet there
are verified on all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.sources.workspace import ensure_checkpoint_dir

BITS = 64
#: What a shuffled row costs, measured in comparisons of two fingerprints.
_ROW_COST = 100
#: Fingerprints under one probe value that a task compares at once; more are spread over several groups.
_GROUP = 16_384


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the lower-case text: a bit is set if it is in over half of the shingles' XXH64 hashes."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle_words]), seed) for i in range(n)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, print) with the fingerprint of every whole text as a signed 64-bit integer."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "print"])

    return rows.mapInArrow(hashed, "id bigint, print bigint")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, as a 64 x 64 matrix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    found = prints.select("print").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    matrix = np.zeros(BITS * BITS, np.int64)
    for row in found.collect():  # 4096 rows at most
        matrix[row.cell] = row.n
    return matrix.reshape(BITS, BITS)


def correlated_groups(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits dealt into ``parts`` groups of nearly equal size, each filled with the bits most correlated to it."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def choose_partitions(together: np.ndarray, n: int, radius: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, of least estimated cost for ``n`` fingerprints."""
    n = max(n, 1)
    share = np.diag(together) / n
    differ = 2 * share * (1 - share)  # how likely two fingerprints differ in a bit
    best_cost, best = math.inf, []
    for parts in range(1, radius + 2):
        groups = correlated_groups(together, n, parts)
        plans = {0: (0.0, [])}  # by the sum of t + 1 so far
        for group in groups:
            within = np.zeros(radius + 2)  # chance that two differ in so many bits of the group
            within[0] = 1
            for d in differ[group]:
                within[1:] = within[1:] * (1 - d) + within[:-1] * d
                within[0] *= 1 - d
            new: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(radius + 1 - used):
                    keys = math.comb(len(group), t)
                    more = cost + n * keys * _ROW_COST + n * n / 2 * within[: t + 1].sum()
                    if more < new.get(used + t + 1, (math.inf,))[0]:
                        new[used + t + 1] = more, [*chosen, (group, t)]
            plans = new
        cost, chosen = plans.get(radius + 1, (math.inf, []))
        if cost < best_cost:
            best_cost, best = cost, chosen
    return best


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def probes(partitions: list[tuple[list[int], int]]) -> Column:
    """Array of (variant, value): what a fingerprint is looked up under."""
    masks = []
    for group, t in partitions:
        for blank in combinations(group, t):
            masks.append(reduce(lambda m, b: m | 1 << b, set(group) - set(blank), 0))
    numbered = F.lit([_signed(m) for m in masks]).cast("array<bigint>")
    return F.transform(numbered, lambda m, i: F.struct(i.alias("variant"), F.col("print").bitwiseAND(m).alias("value")))


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Enough links of at most ``radius`` bits to connect all values that such links connect."""
    links, left = [], np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= radius
            if near.any():
                links += [(x, y) for y in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def link_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``radius`` bits; not every pair of a group."""
    partitions = choose_partitions(bit_counts(prints), prints.count(), radius)
    keys = prints.select("print", F.explode(probes(partitions)).alias("key")).select("print", "key.*")
    # A value that very many share is dealt into chunks, and every two chunks meet in a group of their own.
    large = keys.groupBy("variant", "value").count().where(F.col("count") > _GROUP)
    large = large.select("variant", "value", F.ceil(F.col("count") / _GROUP).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda d: F.least(chunk, d) * F.col("chunks") + F.greatest(chunk, d))
    groups = keys.join(large, ["variant", "value"], "left").select(
        "variant", "value", F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("group"), "print"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in range(4)]

        def links(variant, value, group, own):
            if not len(own):
                return
            new = np.flatnonzero((np.diff(variant) != 0) | (np.diff(value) != 0) | (np.diff(group) != 0)) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(own)]
            pairs = []
            two = starts[ends - starts == 2]  # most groups that aren't single
            near = np.bitwise_count(own[two] ^ own[two + 1]) <= radius
            pairs += list(zip(own[two[near]], own[two[near] + 1]))
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                pairs += spanning_links(own[s:e], radius)
            if pairs:
                a, b = np.array(pairs, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])

        for batch in batches:
            rows = [np.concatenate([h, batch.column(k).to_numpy().astype(np.int64)]) for k, h in enumerate(held)]
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) & (rows[2] == rows[2][-1]) if len(rows[0]) else []
            whole = len(same) - int(np.sum(same))  # the last group may go on in the next batch
            yield from links(*[r[:whole] for r in rows[:3]], rows[3][:whole].view(np.uint64))
            held = [r[whole:] for r in rows]
        yield from links(*held[:3], held[3].view(np.uint64))

    by = ["variant", "value", "group"]
    return groups.repartition(*by).sortWithinPartitions(*by).mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id_column``, print (its fingerprint) and component_id.

    Documents are in one component if a chain of fingerprints leads from one to
    the other in steps of at most ``max_distance`` bits; component_id is the
    smallest id in it. A text of fewer words than a shingle is one shingle;
    one without words has fingerprint zero. Null ids are ignored for
    component_id, which is null if a component has no other. Repeated rows and
    ids are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    linked = connected_components(link_prints(distinct, max_distance))
    rooted = distinct.join(linked, F.col("print") == F.col("node"), "left")
    rooted = rooted.select("print", "least", F.coalesce("component", "print").alias("component"))
    least = rooted.groupBy("component").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "component").select("print", "component_id").checkpoint()
    return prints.join(named, "print").select(F.col("id").alias(id_column), "print", "component_id")
