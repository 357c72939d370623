import functools
import itertools
import random
from collections import defaultdict

import numpy as np
from corpora import SCHEMA, TOKENIZER, documents
from meterflow.llm.packing import closest_fill, pack_sequences
from tokenizers import Tokenizer


@functools.cache
def plain_tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def expected_ids(text):
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def test_fill_is_the_closest_there_is():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(0, 9))]
        capacity = rng.randint(1, 90)
        sums = {sum(x) for k in range(len(lengths) + 1) for x in itertools.combinations(lengths, k)}
        taken = closest_fill({x: lengths.count(x) for x in lengths}, capacity)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= capacity)
        assert all(n <= lengths.count(k) for k, n in taken.items())


def test_every_token_lies_in_one_place(spark):
    rows = documents(n=120)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = pack_sequences(docs, TOKENIZER, length=64, pool_size=30).collect()
    places, texts = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        places[r.sequence_id].append((r.offset, len(ids)))
        texts[r.doc_id].append((r.start, r.doc_tokens, ids))
    short = 0
    for pieces in places.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 64
        short += end < 64
    assert short <= 2  # one a partition
    for key, own in [(k, [r[1] for r in rows if r[0] == k]) for k in texts]:
        if len(own) == 1:
            ids = [i for _, _, piece in sorted(texts[key]) for i in piece]
            assert ids == expected_ids(own[0]) and texts[key][0][1] == len(ids)
    assert sum(len(x[2]) for v in texts.values() for x in v) == sum(len(expected_ids(r[1])) for r in rows)


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
