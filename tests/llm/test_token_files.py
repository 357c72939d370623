import os

import numpy as np
import pyarrow as pa
from corpora import SCHEMA, TOKENIZER, documents
from meterflow.llm.token_files import SequenceReader, arrow_uri, read_token_files, write_token_files
from meterflow.llm.tokens import TokenEncoder
from test_packing import expected_ids


def test_round_trip_in_id_order(spark, scratch_dir):
    rows = documents(n=60)
    folder = f"{scratch_dir}/tokens"
    parts = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, TOKENIZER, length=16)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert len(got) == len(rows) == sum(r.n_docs for r in parts.collect())
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in got]
    assert keys == sorted(keys)
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens * 4 == len(r.tokens)
        at += r.n_tokens
        own = [x[1] for x in rows if x[0] == r.doc_id]
        assert np.frombuffer(r.tokens, "<u4").tolist() in [expected_ids(text) for text in own]


def test_sequences_are_equal_long_and_read_in_place(spark, scratch_dir):
    folder = f"{scratch_dir}/tokens"
    docs = spark.createDataFrame(documents(n=30), SCHEMA)
    for part in write_token_files(docs, folder, TOKENIZER, length=32).collect():
        source = pa.memory_map(f"{part.path}.arrow")
        reader = SequenceReader(source)
        n = -(-part.n_tokens // 32)
        assert sum(reader.reader.get_batch(k).num_rows for k in range(reader.reader.num_record_batches)) == n
        assert reader.sequence(n - 1).dtype == np.uint16 and len(reader.sequence(n - 1)) == 32
        bits = [reader.mask_bits(k) for k in range(reader.reader.num_record_batches)]
        mask = np.concatenate([np.unpackbits(b, bitorder="little")[: len(reader.batch(k))] for k, b in enumerate(bits)])
        assert not any(b.flags.owndata for b in bits)
        assert mask.sum() == part.n_tokens and mask[: part.n_tokens].all()
        before = pa.total_allocated_bytes()
        view = reader.sequence(0)
        assert pa.total_allocated_bytes() == before and not view.flags.owndata


def test_ids_are_those_of_the_library():
    encoder = TokenEncoder(TOKENIZER)
    for text in ("one <|endoftext|> two three", "<|endoftext|>", "a b<|endoftext|>c  d ", "an <|endof text|>"):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == expected_ids(text)[:-1]
    assert 50256 in np.frombuffer(encoder.encode("x <|endoftext|>"), np.uint32)
    assert 50256 not in np.frombuffer(TokenEncoder(TOKENIZER, special_as_text=True).encode("x <|endoftext|>"), np.uint32)


def test_storage_schemes():
    assert [arrow_uri(x) for x in ("s3a://bucket/x", "s3://b/s3a://", "hdfs://n:1/x", "file:///x", "/x")] == ["s3://bucket/x", "s3://b/s3a://", "hdfs://n:1/x", "file:///x", "/x"]


def test_empty_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    assert write_token_files(spark.createDataFrame([], SCHEMA), folder, TOKENIZER).count() == 0
    assert read_token_files(spark, folder).count() == 0
