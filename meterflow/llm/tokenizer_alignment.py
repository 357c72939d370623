"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; within
a group, tokens that share bytes are linked. How often a pair of ids is linked
in the corpus tells which id of one vocabulary stands for which of the other.

Counting pairs needs more memory than a task has, so it spills: tasks write sorted,
compressed runs of (pair, document) records, dealt into buckets by the second tokenizer's id. The
runs' sums are merged through a heap, which yields the pairs in order of that id and so
its most frequent partner. Then every run takes the counts it needs and adds
them up for its documents.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir

_BUCKETS = 16
_BUCKET_BITS = 4
_ID_BITS = 20
_DOC_BITS = 24
#: Links and documents of a run, at most (but for one document with more links).
_LINKS, _DOCS = 2_000_000, 1 << _DOC_BITS
#: Runs whose sums meet in one merge.
_FAN_IN = 256


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Alignment(NamedTuple):
    """Numbers of tokens and groups, the links as pair keys, and the groups as text: ``a1,a2|b1;a3|b2``."""

    n_a: int
    n_b: int
    n_groups: int
    links: bytes
    groups: str


class Aligner:
    """Aligns a byte-level ``tokenizers`` file with a ``sentencepiece`` model.

    No token of either reaches over a single space into the word before, so
    a text without runs of white space is aligned word by word, and words are
    remembered. Vocabularies for which that doesn't hold are used on whole texts.
    """

    def __init__(self, path_a: str, path_b: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per Spark task
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # text that spells a special token stays text
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        byte_of, size = _byte_of(), self.a.get_vocab_size()
        tokens = [self.a.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = [bytes(map(byte_of.get, t)) if all(c in byte_of for c in t) else t.encode() for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        self.by_word = not any(" " in t.decode("utf-8", "replace").lstrip() for t in (*self.bytes_a, *self.bytes_b))
        self.most_words, self.words = most_words, {}
        # Ids as text with what follows them: another id of the group, or its second half or end.
        self.written = np.array([f"{i}{mark}" for n, marks in ((size, ",|"), (len(pieces), ",;")) for mark in marks for i in range(n)], object)

    def _cut(self, text: str, ends: np.ndarray) -> list[Alignment] | None:
        """Alignments of the parts of a space and ``text`` that end at ``ends``; None if a tokenizer changes the bytes."""
        whole = (" " + text).encode("utf-8", "surrogatepass")
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text)
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        a, b = np.array(a), np.array(b)
        end_a, end_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        first, last = np.searchsorted(end_b, end_a - self.size_a[a], "right"), np.searchsorted(end_b, end_a)
        closes_a = end_b[last] == end_a
        both = end_a[closes_a]
        times = last - first + 1
        at_a = np.repeat(np.arange(len(a)), times)
        at_b = np.arange(len(at_a)) - np.repeat(times.cumsum() - times - first, times)
        links = pair_keys(a[at_a].astype(np.uint64), b[at_b].astype(np.uint64)).tobytes()
        closes_b = np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True
        group = np.concatenate([2 * np.searchsorted(both, end_a), 2 * np.searchsorted(both, end_b) + 1])
        n = len(self.size_a)
        names = np.concatenate([a + n * closes_a, 2 * n + b + len(self.size_b) * closes_b])[np.argsort(group, kind="stable")]
        names = self.written[names].tolist()
        stop_a, stop_b, stop_g = (np.searchsorted(x, ends, "right") for x in (end_a, end_b, both))
        counts = [np.diff(x, prepend=0).tolist() for x in (stop_a, stop_b, stop_g)]
        stop_n, stop_k = (stop_a + stop_b).tolist(), (8 * times.cumsum()[stop_a - 1]).tolist()
        groups = ["".join(names[i:j])[:-1] for i, j in zip([0, *stop_n], stop_n)]
        return list(map(Alignment, *counts, [links[i:j] for i, j in zip([0, *stop_k], stop_k)], groups))

    def _learn(self, new: list[str]) -> None:
        sizes = np.array([1 + len(w.encode("utf-8", "surrogatepass")) for w in new])
        found = self._cut(" ".join(new), sizes.cumsum())
        # A word whose bytes change spoils the others' alignment only if they are looked at together.
        self.words.update(zip(new, found or [(self._cut(w, sizes[k : k + 1]) or [False])[0] for k, w in enumerate(new)]))

    def _align(self, text: str | None, words: list[str]) -> list[Alignment]:
        parts = list(map(self.words.get, words))
        if None in parts:
            return self._cut(text, np.array([1 + len(text.encode("utf-8", "surrogatepass"))])) or [] if text else []
        return [] if False in parts else parts

    def align(self, texts: list[str | None]) -> list[list[Alignment]]:
        """The alignment of a space and each text, in parts; none for a null or empty text or if a tokenizer changes its bytes."""
        words = [text.split(" ") if text and self.by_word else [""] for text in texts]
        if len(self.words) > self.most_words:
            self.words.clear()
        new = [w for w in set().union(*words).difference(self.words) if w and not (w[0].isspace() or w[-1].isspace())]
        for k in range(0, len(new), 5000):
            self._learn(new[k : k + 5000])
        return list(map(self._align, texts, words))


@functools.cache
def _shared_aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Keys of id pairs that sort by the bucket of b, then by b, then by a."""
    low = b & np.uint64(_BUCKETS - 1)
    turned = (low << np.uint64(_ID_BITS - _BUCKET_BITS)) | (b >> np.uint64(_BUCKET_BITS))
    return (turned << np.uint64(_ID_BITS)) | a


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equally many integers, compressed: the first, which rises, as differences; bytes of equal rank together."""
    first, *others = [c.astype(np.uint64) for c in columns]
    table = np.stack([np.diff(first, prepend=np.uint64(0)), *others])
    return zstandard.compress(table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def unpacked(data: bytes, n: int) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(n, 8, -1).transpose(0, 2, 1)
    table = np.ascontiguousarray(table).view(np.uint64).reshape(n, -1)
    table[0] = np.cumsum(table[0], dtype=np.uint64)
    return table


_RUNS = "run bigint, bucket int, at int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, records binary, sums binary"
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def _spilled(docs: DataFrame, path_a: str, path_b: str, digest: bool) -> DataFrame:
    """A row for each document (``at`` tells its place in its run) and one for each run and bucket."""
    id_type = docs.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, run = _shared_aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        schema = None
        rows, links, held = [], [], 0

        def spilled() -> pa.RecordBatch:
            keys = np.concatenate(links) if links else np.zeros(0, np.uint64)
            keys.sort()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            times, keys = np.diff(starts, append=len(keys)), keys[starts]
            pairs = keys >> np.uint64(_DOC_BITS)
            ends = np.searchsorted(pairs, np.arange(1, _BUCKETS + 1, dtype=np.uint64) << np.uint64(2 * _ID_BITS - _BUCKET_BITS)).tolist()
            for bucket, (i, j) in enumerate(zip([0, *ends], ends)):
                if i < j:
                    first = np.flatnonzero(np.append(True, pairs[i + 1 : j] != pairs[i : j - 1]))
                    sums = packed(pairs[i:j][first], np.add.reduceat(times[i:j], first))
                    rows.append({"run": run, "bucket": bucket, "records": packed(keys[i:j], times[i:j]), "sums": sums})
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            schema = schema or pa.schema([
                ("run", pa.int64()), ("bucket", pa.int32()), ("at", pa.int32()), *[(c, pa.int64()) for c in _NUMBERS],
                ("groups", pa.string()), ("records", pa.binary()), ("sums", pa.binary()), ("id", batch.schema.field("id").type),
            ])
            aligned = (p for k in range(0, batch.num_rows, 200) for p in aligner.align(batch.column(1).slice(k, 200).to_pylist()))
            for key, parts in zip(batch.column(0), aligned):
                n_a, n_b, n_groups, linked, groups = zip(*parts) if parts else ((),) * 5
                own, groups = np.frombuffer(b"".join(linked), np.uint64), ";".join(groups)
                if digest and groups:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                at = len(rows)
                rows.append({
                    "run": run, "at": at, "id": key.as_py(), "n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups),
                    "n_links": len(own), "groups": groups,
                })
                if len(own):
                    links.append((own << np.uint64(_DOC_BITS)) | np.uint64(at))
                    held += len(own)
                if held > _LINKS or len(rows) == _DOCS:
                    yield spilled()
                    rows, links, held, run = [], [], 0, run + 1
        if rows:
            yield spilled()

    return docs.mapInArrow(runs, f"{_RUNS}, id {id_type}")


def _merged(sums: DataFrame, groups: int) -> DataFrame:
    """Sums of the same pairs added up in each of so many groups of runs; of one group also whether a pair is its second id's most frequent."""

    def merge(table: pa.Table) -> pa.Table:
        runs = [unpacked(x, 2) for x in table["sums"].to_pylist()]
        # Numpy's own sort would do for a few runs, but holds all of them at once.
        ordered = heapq.merge(*[zip(*run.tolist()) for run in runs], key=itemgetter(0))
        pairs, counts = zip(*[(pair, sum([n for _, n in same])) for pair, same in groupby(ordered, itemgetter(0))])
        columns = [np.array(pairs, np.uint64), np.array(counts, np.uint64)]
        if groups == 1:
            starts = np.flatnonzero(np.append(True, np.diff(columns[0] >> np.uint64(_ID_BITS)) > 0))
            most = np.repeat(np.maximum.reduceat(columns[1], starts), np.diff(starts, append=len(pairs)))
            columns.append(columns[1] == most)
        return pa.table({"bucket": table["bucket"][:1], "run": table["run"][:1], "sums": pa.array([packed(*columns)], pa.binary())})

    dealt = sums.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(groups)))
    return dealt.groupBy("bucket", "run").applyInArrow(merge, "bucket int, run bigint, sums binary")


def align_tokenizers(
    docs: DataFrame, path_a: str, path_b: str, digest: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id_column``, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``path_a`` is a byte-level file of ``tokenizers``, ``path_b`` a ``sentencepiece`` model; both get a space
    and the text. A link's count is how many links of the corpus join the same two ids: ``count_sum`` adds them
    up, and ``n_best`` counts the links whose count no other partner of
    the second id exceeds. ``groups`` lists the ids as ``a1,a2|b1;a3|b2``, or has the SHA-256 of that with ``digest``.
    Null and empty texts, and those whose bytes a tokenizer changes, have zeros and an empty
    string. Repeated rows and ids are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    spilled = _spilled(rows, path_a, path_b, digest).checkpoint()
    runs = spilled.where("bucket IS NOT NULL")
    n_runs = runs.select("run").distinct().count()
    sums, left = runs.select("bucket", "run", "sums"), n_runs
    while left > _FAN_IN:
        left = -(-left // _FAN_IN) + 1  # never one group, which the last round is for
        sums = _merged(sums, left).checkpoint()
    counts = _merged(sums, 1).select("bucket", F.col("sums").alias("counts"))
    shares = max(1, n_runs // 64)  # so that no task gets all runs of a bucket
    counts = counts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    wanted = runs.select("run", "bucket", F.pmod(F.hash("run"), F.lit(shares)).alias("share"), "records")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for records, counts in zip(batch.column(1), batch.column(2)):
                keys, times = unpacked(records.as_py(), 2)
                pairs, count, best = unpacked(counts.as_py(), 3)
                at = np.searchsorted(pairs, keys >> np.uint64(_DOC_BITS))
                doc = keys & np.uint64(_DOCS - 1)
                order = np.argsort(doc, kind="stable")
                starts = np.flatnonzero(np.append(True, np.diff(doc[order]) > 0))
                add = lambda x: np.add.reduceat(x[order], starts)
                out.append(packed(doc[order][starts], add(times * best[at]), add(times * count[at])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["run", "sums"])

    added = wanted.join(counts, ["bucket", "share"]).select("run", "records", "counts").mapInArrow(add_up, "run bigint, sums binary")

    def finish(table: pa.Table) -> pa.Table:
        is_doc = pa.compute.is_valid(table["at"])
        own = table.filter(is_doc)
        at = own["at"].to_numpy()
        best, total = np.zeros((2, at.max(initial=-1) + 1), np.uint64)
        for sums in table.filter(pa.compute.invert(is_doc))["sums"].to_pylist():
            doc, b, t = unpacked(sums, 3)
            best[doc] += b
            total[doc] += t
        columns = {"n_best": pa.array(best[at].astype(np.int64)), "count_sum": pa.array(total[at].astype(np.int64))}
        return pa.table({c: own[c] for c in ("id", *_NUMBERS, "groups")} | columns)

    of_docs = spilled.where("bucket IS NULL").select("run", "at", "id", *_NUMBERS, "groups")
    id_type = of_docs.schema["id"].dataType.simpleString()
    both = of_docs.unionByName(added, allowMissingColumns=True)
    done = both.groupBy("run").applyInArrow(
        finish, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, n_best bigint, count_sum bigint"
    )
    return done.select(F.col("id").alias(id_column), *_NUMBERS, "n_best", "count_sum", "groups")
