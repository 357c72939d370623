"""Finding benchmark items in documents by SimHash over item-sized windows.

Every window of an item's length gets a SimHash of its words. Fingerprints are cut into
blocks; two within the radius must be close in one block at least, and tables of
all values close to an item's block give the candidates. They are verified by the
weighted share of the item's word shingles that a window holds.

A similar window can still have a distant fingerprint, as one between repetitive text does.
So items that no fingerprint led to are looked for by the shingles they share with the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.sources.workspace import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
BITS, BLOCKS = 64, 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word) | 1


def _shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for every run of k words."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _STEP + hashes[j : j + n]
    return out


def item_shingles(text: str, k: int) -> np.ndarray:
    return _shingles(np.array([_word_hash(w) for w in WORD.findall(text.lower())], np.uint64), k)


class BenchmarkIndex:
    """Items of a benchmark, ready to be looked for in texts.

    Each item comes with its distinct shingles and their weights.
    """

    def __init__(self, items: list[tuple[int, str, list[int], list[float]]], shingle_words: int, similarity: float, radius: int):
        self.k, self.similarity, self.radius = shingle_words, similarity, radius
        self.ids, self.shingles, self.lengths, prints = [], [], [], []
        self.words: dict[str, int] = {}
        self.weight: dict[int, float] = {}
        self.holders, self.of_length = defaultdict(list), defaultdict(list)
        for item, (key, text, own, weights) in enumerate(items):
            words = WORD.findall(text.lower())
            self.words |= {w: _word_hash(w) for w in words}
            hashes = np.array([self.words[w] for w in words], np.uint64)
            self.lengths.append(len(words))
            self.of_length[len(words)].append(item)
            self.ids.append(key)
            self.shingles.append(Counter(_shingles(hashes, shingle_words).tolist()))
            prints.append(self._prints(self._bit_sums(hashes), np.zeros(1, int), len(words))[0])
            self.weight |= zip(np.array(own, np.int64).view(np.uint64).tolist(), weights)
            for s in self.shingles[-1]:
                self.holders[s].append(item)
        self.known = np.array(sorted(self.holders), np.uint64)
        self.total = [sum(n * self.weight[s] for s, n in own.items()) for own in self.shingles]
        self.prints = np.array(prints, np.uint64)
        # For every length and block: which items' block is close enough to each of its 256 values.
        values = np.arange(256, dtype=np.uint8)[:, None]
        self.close = {
            length: [np.bitwise_count(values ^ block) <= radius // BLOCKS for block in self.prints[own].view(np.uint8).reshape(-1, BLOCKS).T]
            for length, own in self.of_length.items()
        }

    @staticmethod
    def _bit_sums(hashes: np.ndarray) -> np.ndarray:
        """Set bits of the words' hashes, summed up to every word."""
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.zeros((len(bits) + 1, BITS), np.int32)
        np.cumsum(bits, axis=0, out=sums[1:], dtype=np.int32)
        return sums

    @staticmethod
    def _prints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """SimHash of the ``size`` words from every start."""
        ones = sums[starts + size] - sums[starts]
        return np.packbits(2 * ones > size, axis=1, bitorder="little").view(np.uint64).ravel()

    def _near_prints(self, words: list[str], hashes: np.ndarray, places: dict[int, list[int]]) -> set[int]:
        """Items with a fingerprint within the radius of a window's.

        Windows that share no shingle with an item of their length can't be similar and are passed over.
        """
        for i in np.flatnonzero(hashes == 0):
            hashes[i] = _word_hash(words[i])
        sums, found = self._bit_sums(hashes), set()
        for length in {self.lengths[item] for item in places}:
            items, size = self.of_length[length], min(length, len(words))
            shared = np.unique(np.concatenate([places[item] for item in items if item in places]))
            starts = np.unique(shared[:, None] - np.arange(size - self.k + 1))
            starts = starts[(starts >= 0) & (starts <= len(words) - size)]
            prints = self._prints(sums, starts, size)
            blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
            candidates = np.zeros((len(starts), len(items)), bool)
            for b, close in enumerate(self.close[length]):
                candidates |= close[blocks[:, b]]
            candidates &= np.bitwise_count(prints[:, None] ^ self.prints[items]) <= self.radius
            found.update(items[k] for k in np.flatnonzero(candidates.any(0)))
        return found

    def find(self, text: str | None) -> list[dict]:
        """Items that the text holds, each with its most similar window and what led to it."""
        words = WORD.findall((text or "").lower())
        hashes = np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))
        shingles = _shingles(hashes, self.k)
        if not len(shingles) or not len(self.known):
            return []
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        places = defaultdict(list)
        for a in np.flatnonzero(self.known[at] == shingles).tolist():
            for item in self.holders[int(shingles[a])]:
                places[item].append(a)
        if not places:
            return []
        near = self._near_prints(words, hashes.copy(), places)
        hits = []
        for item in sorted(places, key=lambda i: i not in near):
            if hit := self._best_window(item, places[item], shingles, len(words)):
                hits.append(hit | {"found_by": "fingerprint" if item in near else "shingles"})
        return hits

    def _best_window(self, item: int, anchors: list[int], shingles: np.ndarray, n_words: int) -> dict | None:
        """The window that holds most of the item's shingles by weight, if that is enough.

        ``anchors`` are the places of the item's shingles in the text, in order. Some best window
        ends with one of them and holds those before it that are near enough.
        """
        size = min(self.lengths[item], n_words)
        held, wanted = size - self.k + 1, self.shingles[item]
        known = shingles[anchors].tolist()
        inside, weight, first, best, place = Counter(), 0.0, 0, 0.0, 0
        for last, s in zip(anchors, known):
            inside[s] += 1
            if inside[s] <= wanted[s]:  # repeated more often than in the item, a shingle adds nothing
                weight += self.weight[s]
            while anchors[first] <= last - held:
                left = known[first]
                if inside[left] <= wanted[left]:
                    weight -= self.weight[left]
                inside[left] -= 1
                first += 1
            if weight > best + 1e-9:
                best, place = weight, anchors[first]
        best /= self.total[item]
        if best < self.similarity - 1e-9:
            return None
        return {"item_id": self.ids[item], "similarity": float(min(best, 1.0)), "start": min(place, n_words - size), "n_words": size}


def _weighted(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Distinct items (id, text) of a shingle or more, with their distinct ``shingles`` and the ``weights`` of these.

    A shingle weighs less the more of the whole benchmark's items hold it.
    """
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        own = [np.unique(item_shingles(t, shingle_words)).view(np.int64) for t in texts.to_pylist()]
        return pa.array(own, pa.list_(pa.int64()))

    items = benchmark.where("text IS NOT NULL").distinct().withColumn("shingles", shingles("text")).where(F.size("shingles") > 0).checkpoint()
    each = items.select("id", "text", F.explode("shingles").alias("s"))
    held = each.groupBy("s").agg(F.log1p(F.lit(items.count()) / F.count("*")).alias("weight"))
    return each.join(held, "s").groupBy("id", "text").agg(F.collect_list(F.struct("s", "weight")).alias("own")).select(
        "id", "text", F.col("own.s").alias("shingles"), F.col("own.weight").alias("weights")
    )


def _in_blocks(items: DataFrame, most_chars: int) -> Iterator[list[tuple]]:
    """Items in lists of at most ``most_chars`` characters, or one item."""
    held, size = [], 0
    for row in items.toLocalIterator():
        if held and size + len(row.text) > most_chars:
            yield held
            held, size = [], 0
        held.append(tuple(row))
        size += len(row.text)
    if held:
        yield held


_HITS = "array<struct<item_id:bigint,similarity:double,start:bigint,n_words:bigint,found_by:string>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    radius: int = 15,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = 8_000_000,
) -> DataFrame:
    """``docs`` with the array column ``benchmark_hits`` (item_id, similarity, start, n_words, found_by), replacing one of that name.

    A hit is a window of the item's length, from word ``start`` of the text,
    that holds at least ``similarity`` of the item's shingles by weight; rare
    shingles weigh more. Words are runs of letters and digits in lower case.
    ``found_by`` is "fingerprint" if one of the text's windows has a fingerprint within ``radius`` bits of
    the item's, else "shingles". Null and short texts have no hits, and items of fewer words than a shingle
    are not looked for. A repeated item counts once, one with several ids for each; repeated documents all
    get their hits. The benchmark is read in blocks of at most ``block_chars`` characters, which don't change
    the result: one after another is sent to the tasks for a pass over the documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = _weighted(benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")), shingle_words)
    docs = docs.drop("benchmark_hits")
    blocks = _in_blocks(items, block_chars)
    first, second = next(blocks, []), next(blocks, None)
    none = F.array().cast(_HITS)

    def with_hits(rows: DataFrame, items: list[tuple]) -> DataFrame:
        index = BenchmarkIndex(items, shingle_words, similarity, radius)
        empty = rows.withColumn("benchmark_hits", none)

        def add_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                last, text = batch.num_columns - 1, batch.schema.get_field_index(text_column)
                hits = [index.find(t.as_py()) for t in batch.column(text)]
                yield batch.set_column(last, "benchmark_hits", pa.array(hits, batch.column(last).type))

        return empty.mapInArrow(add_hits, StructType([*rows.schema, empty.schema["benchmark_hits"]]))

    if second is None:
        return with_hits(docs, first)
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).checkpoint()
    texts = rows.select("row", F.col("doc")[text_column].alias(text_column))
    found = [
        with_hits(texts, block).where(F.size("benchmark_hits") > 0).select("row", "benchmark_hits").checkpoint()
        for block in chain([first, second], blocks)
    ]
    every = reduce(DataFrame.unionAll, found).groupBy("row").agg(F.flatten(F.collect_list("benchmark_hits")).alias("benchmark_hits"))
    return rows.join(every, "row", "left").select("doc.*", F.coalesce("benchmark_hits", none).alias("benchmark_hits"))
