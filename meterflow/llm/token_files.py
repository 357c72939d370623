"""Token ids in Arrow files that training jobs map into memory.

A part holds consecutive documents. Its sequence file has record batches of
two fixed-size lists, ``tokens`` and ``mask``: each row is one sequence of the
same length, so sequence k lies at a known place and is read without copying.
Only the end of a part is padded, where the mask is false. Beside it, an index
file has each document's first token and length in that part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tokens import END, shared_encoder

_BATCH_ROWS = 256
_MANIFEST = "part int, path string, n_docs bigint, n_tokens bigint, length int"


#: Schemes that Spark and Arrow name differently.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(uri: str) -> str:
    """The same place as Arrow's file systems name it."""
    scheme, sign, rest = uri.partition("://")
    return _SCHEMES.get(scheme, scheme) + sign + rest


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(uri))


class SequenceWriter:
    """Appends token ids to an Arrow file of equal-length sequences."""

    def __init__(self, sink, length: int, dtype: type):
        self.length, self.dtype = length, dtype
        item = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.size += len(ids)
        if self.size >= self.length * _BATCH_ROWS:
            self._write(self.size // (self.length * _BATCH_ROWS) * _BATCH_ROWS)

    def _write(self, rows: int) -> None:
        ids = np.concatenate(self.held)
        now, later = ids[: rows * self.length], ids[rows * self.length :]
        self.held, self.size = [later.copy()], len(later)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(now)] = now
        mask = np.arange(len(padded)) < len(now)
        for at in range(0, len(padded), self.length * _BATCH_ROWS):
            part = slice(at, at + self.length * _BATCH_ROWS)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), self.length) for x in (padded, mask)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(-(-self.size // self.length))
        self.writer.close()


class SequenceReader:
    """Random access to the sequences and token ranges of one file."""

    def __init__(self, source):
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("tokens").type.list_size

    def batch(self, k: int) -> np.ndarray:
        return self.reader.get_batch(k).column("tokens").flatten().to_numpy(zero_copy_only=True)

    def mask_bits(self, k: int) -> np.ndarray:
        """The masks of batch ``k`` as they lie in the file, eight to a byte, lowest bit first."""
        return np.frombuffer(self.reader.get_batch(k).column("mask").flatten().buffers()[1], np.uint8)

    def sequence(self, k: int) -> np.ndarray:
        at = k % _BATCH_ROWS * self.length
        return self.batch(k // _BATCH_ROWS)[at : at + self.length]

    def tokens(self, start: int, n: int) -> np.ndarray:
        step, pieces = self.length * _BATCH_ROWS, []
        while n > 0:
            k, at = divmod(start, step)
            piece = self.batch(k)[at : at + n]
            pieces.append(piece)
            start, n = start + len(piece), n - len(piece)
        return pieces[0] if len(pieces) == 1 else np.concatenate(pieces or [np.zeros(0, np.uint32)])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode all documents into ``folder`` in ascending id order; returns one row per part.

    ``folder`` is a path or URI that every executor can write to. Each document
    ends with id 0; a null or empty text is that id alone. Null ids come first,
    equal ids in an order that depends on their texts only. File names are
    new for every attempt of a task and the manifest, written last, lists those
    of finished tasks, so lost executors leave no wrong part behind.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        dtype = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        writer, keys, sizes = None, [], []
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    system, local = _open(path)
                    sink = system.open_output_stream(f"{local}.arrow")
                    writer = SequenceWriter(sink, length, dtype)
                ids = np.frombuffer(encoder.encode(text.as_py()) + END, "<u4")
                writer.add(ids)
                keys.append(key.as_py())
                sizes.append(len(ids))
        if writer is None:
            return
        writer.close()
        sink.close()
        n = np.array(sizes, np.int64)
        index = pa.table({"id": pa.array(keys, pa.int64()), "start": np.cumsum(n) - n, "n_tokens": n})
        with system.open_output_stream(f"{local}.docs.arrow") as out, pa.ipc.new_file(out, index.schema) as f:
            f.write_table(index)
        row = {"part": [part], "path": [path], "n_docs": [len(n)], "n_tokens": [int(n.sum())], "length": [length]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("length", pa.int32())]))

    spark = docs.sparkSession
    system, local = _open(folder)
    system.create_dir(local, recursive=True)
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written folder: doc_id, start (ids of all documents before it), n_tokens, tokens.

    ``tokens`` are little-endian unsigned 32-bit ids. One task reads one part at a time.
    """
    parts = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.select("path", F.coalesce(before, F.lit(0)).alias("base"))  # one row per part

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*batch.to_pydict().values()):
                system, local = _open(path)
                with system.open_input_file(f"{local}.docs.arrow") as f:
                    index = pa.ipc.open_file(f).read_all()
                is_local = isinstance(system, fs.LocalFileSystem)
                source = pa.memory_map(f"{local}.arrow") if is_local else system.open_input_file(f"{local}.arrow")
                with source:
                    reader = SequenceReader(source)
                    for docs in index.to_batches(max_chunksize=2000):
                        spans = zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist())
                        ids = [reader.tokens(start, n).astype("<u4").tobytes() for start, n in spans]
                        start = pa.array(docs["start"].to_numpy() + base)
                        yield pa.RecordBatch.from_arrays([docs["id"], start, docs["n_tokens"], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])

    spread = placed.repartition(max(1, parts.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")
