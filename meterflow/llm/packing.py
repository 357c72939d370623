"""Packing documents into training sequences of a fixed length by minimum bin slack.

Every document is cut into full windows, which need no packing, and one
remainder. Remainders wait in a pool; a window takes the longest one and then
the multiset of others whose lengths come closest to the space left. A bitset
holds the sums that can be reached, and walking it backwards tells how many
remainders of each length are used.

Each Spark partition packs its own documents: nothing is shuffled, and a task
holds at most ``pool_size`` remainders, each shorter than a window.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tokens import END, shared_encoder

_ID_BYTES = 4
_BATCH_BYTES = 16_000_000


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``capacity`` as it can be.

    ``counts`` has the available number of pieces by length. Longer pieces are
    preferred among equal sums; the result is empty if nothing fits.
    """
    reach, within, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            wider = (reach | reach << length) & within
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> capacity:
            break
    left, taken = reach.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken[length] += 1
            left -= length
    return dict(taken)


class SequencePacker:
    """Places the tokens of one document after another; ``add`` and ``finish`` yield placed pieces.

    A piece is (document, start in the document, ids, sequence number, offset in the sequence).
    """

    def __init__(self, length: int, pool_size: int):
        self.length, self.pool_size = length, pool_size
        self.pool: dict[int, deque] = defaultdict(deque)
        self.waiting = self.sequences = 0

    def _keep(self, document, start: int, ids: bytes) -> None:
        self.pool[len(ids) // _ID_BYTES].append((document, start, ids))
        self.waiting += 1

    def _take(self, length: int):
        piece = self.pool[length].popleft()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        window = self.length * _ID_BYTES
        whole = len(ids) // window * window
        for at in range(0, whole, window):
            yield document, at // _ID_BYTES, ids[at : at + window], self.sequences, 0
            self.sequences += 1
        if whole < len(ids):
            self._keep(document, whole // _ID_BYTES, ids[whole:])
        while self.waiting > self.pool_size:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        longest = max(self.pool)
        pieces = [self._take(longest)]
        for length, n in closest_fill({k: len(v) for k, v in self.pool.items()}, self.length - longest).items():
            pieces += [self._take(length) for _ in range(n)]
        offset = 0
        for document, start, ids in pieces:
            yield document, start, ids, self.sequences, offset
            offset += len(ids) // _ID_BYTES
        if offset < self.length and self.waiting:  # no sum fits exactly: cut one more piece to fill the rest
            document, start, ids = self._take(max(self.pool))
            cut = (self.length - offset) * _ID_BYTES
            yield document, start, ids[:cut], self.sequences, offset
            self._keep(document, start + cut // _ID_BYTES, ids[cut:])
        self.sequences += 1


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    length: int = 1024,
    pool_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``length`` tokens.

    Returns ``id_column``, start (token position in the document), tokens
    (little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset.
    Every document ends with id 0, so a null or empty text is one token long.
    Each row is a document of its own, whatever its id: repeated and null ids
    are packed like others. Only the last sequence of a partition can be short.
    Rows of a partition must come in the same order if a task is repeated, as
    they do from a file scan; checkpoint other inputs first.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer), SequencePacker(length, pool_size)
        first = TaskContext.get().partitionId() << 33

        def placed():
            for batch in batches:
                for key, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode(text.as_py()) + END
                    yield from packer.add((key.as_py(), len(ids) // _ID_BYTES), ids)
            yield from packer.finish()

        def as_batch(held):
            documents, starts, ids, sequences, offsets = zip(*held)
            columns = [
                pa.array([x[0] for x in documents], id_arrow), pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
                pa.array([x[1] for x in documents], pa.int64()), pa.array([first + x for x in sequences], pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        held, size = [], 0
        for piece in placed():
            held.append(piece)
            size += len(piece[2]) + 100
            if size > _BATCH_BYTES:
                yield as_batch(held)
                held, size = [], 0
        if held:
            yield as_batch(held)

    from pyspark.sql.pandas.types import to_arrow_type

    id_arrow = to_arrow_type(rows.schema["id"].dataType)
    names = ["id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
    schema = f"id {id_type}, start bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)
