import random

import numpy as np
import pytest
import xxhash
from corpora import SCHEMA, documents, sentences
from meterflow.llm import near_duplicates as simhash
from meterflow.llm.components import connected_components


def components(values, linked):
    """Smallest member that each value reaches, by walking the links."""
    out, left = {}, set(values)
    while left:
        todo = [min(left)]
        root = todo[0]
        left.discard(root)
        while todo:
            x = todo.pop()
            out[x] = root
            near = {y for y in left if linked(x, y)}
            left -= near
            todo += near
    return out


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(45)]
    pairs = {frozenset(x) for x in links}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({x for a, b in links if a != b for x in (a, b)}, lambda a, b: frozenset((a, b)) in pairs)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_found_with_odd_rows(spark):
    rows, rng = documents(n=30), random.Random(2)
    for k in range(6):
        words = " ".join(sentences(40 + k, 60)).split()
        for j in range(5):
            words[rng.randrange(len(words))] = f"new{j}"
            rows.append((1000 + 10 * k + j, " ".join(words), "s"))
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] not in (None, 1)}
    for r in got:
        if r.doc_id in prints:
            assert r.print & (2**64 - 1) == prints[r.doc_id]
    every = {plain_fingerprint(r[1]) for r in rows}
    root = components(every, lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for r in rows:
        if r[0] is not None:
            at = root[plain_fingerprint(r[1])]
            least[at] = min(least.get(at, r[0]), r[0])
    assert all(r.component_id == least.get(root[r.print & (2**64 - 1)]) for r in got)
    assert sum(r.component_id != r.doc_id for r in got if (r.doc_id or 0) >= 1000) >= 15


@pytest.mark.parametrize("group", [16_384, 20])
def test_no_link_is_lost_in_dense_groups(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "_GROUP", group)
    rng = random.Random(group)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)}
    values |= {rng.getrandbits(64) for _ in range(300)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.link_prints(spark.createDataFrame([(v,) for v in signed], "print long"), 4)
    pairs = [(r.a & (2**64 - 1), r.b & (2**64 - 1)) for r in links.collect()]
    assert all(0 < (a ^ b).bit_count() <= 4 for a, b in pairs)
    found = {frozenset(x) for x in pairs}
    assert components(values, lambda a, b: frozenset((a, b)) in found) == components(values, lambda a, b: (a ^ b).bit_count() <= 4)


@pytest.mark.parametrize("n", [10, 10**5, 10**9])
def test_partitions_keep_the_pigeonhole_promise(n):
    share = np.full((64, 64), n // 4)
    np.fill_diagonal(share, n // 2)
    for radius in (0, 3, 4, 7):
        chosen = simhash.choose_partitions(share, n, radius)
        assert sorted(b for group, _ in chosen for b in group) == list(range(64)) or radius == 0
        assert sum(t + 1 for _, t in chosen) == radius + 1


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
