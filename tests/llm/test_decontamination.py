import math
import random
import re
from collections import Counter

from corpora import SCHEMA, documents, sentences
from meterflow.llm.decontamination import find_benchmark_items

ITEMS = "item_id long, text string"


def test_items_are_found_whole_changed_and_repeated(spark):
    rng = random.Random(4)
    items = [(k, " ".join(sentences(500 + k, 3, 2000))) for k in range(30)] + [(90, None), (91, ""), (92, "too short")]
    rows, planted = documents(n=30), set()
    for k in range(60):
        around = sentences(700 + k, 8, 2000)
        words = items[k % 30][1].split()
        if k % 3 == 1:
            words[len(words) // 2] = "changed"
        text = " ".join(words).upper().replace(" ", "\n" if k % 2 else " ")
        if k % 3 != 2:
            shingles = len(words) - 4
            if k % 3 == 0 or shingles - 5 >= 0.8 * shingles:  # a changed word spoils five shingles
                planted.add((1000 + k, k % 30))
            around.insert(rng.randrange(8), text)
        rows.append((1000 + k, " ".join(around), "s"))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_benchmark_items(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert len(found) == len(rows)
    hits = {(r.doc_id, h.item_id): (r, h) for r in found for h in r.benchmark_hits}
    assert set(hits) == planted
    for (_, item), (r, h) in hits.items():
        window = re.findall(r"\w+", r.text.lower())[h.start : h.start + h.n_words]
        wanted = re.findall(r"\w+", items[item][1].lower())
        assert sum(a == b for a, b in zip(window, wanted)) >= len(wanted) - 1


def _plain_hits(rows, items, k=5, limit=0.8):
    """The best window of every item in every text, by looking at all of them."""
    cut = lambda text: re.findall(r"\w+", (text or "").lower())
    shingles = lambda words: Counter(zip(*[words[j:] for j in range(k)]))
    wanted = {(key, text): shingles(cut(text)) for key, text in items if len(cut(text)) >= k}
    held = Counter(s for own in wanted.values() for s in own)
    weigh = lambda own: sum(n * math.log1p(len(wanted) / held[s]) for s, n in own.items())
    for doc, text, _ in rows:
        words = cut(text)
        for (key, item), own in wanted.items():
            size = min(len(cut(item)), len(words))
            windows = [shingles(words[i : i + size]) & own for i in range(len(words) - size + 1)] if len(words) >= k else []
            best = max(map(weigh, windows), default=0) / weigh(own)
            if best >= limit - 1e-9:
                yield doc, key, round(best, 9)


def test_any_blocks_give_what_all_windows_give(spark):
    rng = random.Random(8)
    common = " ".join(sentences(1, 2, 50))
    items = [(k, f"{common if k % 2 else ''} {' '.join(sentences(40 + k, 2, 200))}") for k in range(24)]
    items += [items[0], (77, items[0][1]), (78, None), (79, "too short")]
    rows = []
    for k in range(50):
        words = items[k % 24][1].split()
        for _ in range(k % 4):
            words[rng.choice([0, 1, -1, -2, 9])] = "changed"
        rows.append((k, " ".join([*sentences(90 + k, 2, 200), *words, *["again"] * (k % 3 * 20)]), "s"))
    rows += [rows[0], (900, None, None), (901, "", None), (902, common, None)]
    want = sorted(_plain_hits(rows, items))
    assert 20 < len(want) and len({s for *_, s in want}) > 5
    for size in (300, 8_000_000):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = find_benchmark_items(docs, spark.createDataFrame(items, ITEMS), block_chars=size).collect()
        assert len(found) == len(rows)
        assert sorted((r.doc_id, h.item_id, round(h.similarity, 9)) for r in found for h in r.benchmark_hits) == want


def test_every_item_cut_at_an_end_is_found_down_to_the_limit(spark):
    items, rows, wanted = [], [], {}
    for k in range(300):
        words = " ".join(sentences(2000 + k, 6, 2000)).split()
        items.append((k, " ".join(words)))
        kept = -(-8 * (len(words) - 4) // 10) + 4 - k % 2  # four fifths of the shingles, or one less
        part = words[:kept] if k % 4 < 2 else words[-kept:]
        rows.append((k, " ".join([*["again"] * 60, *part, *["again"] * 60]), "s"))
        if k % 2 == 0:
            wanted[k, k] = (kept - 4) / (len(words) - 4)
    found = find_benchmark_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    got = {(r.doc_id, h.item_id): h.similarity for r in found for h in r.benchmark_hits}
    assert got.keys() == wanted.keys()
    assert all(abs(got[k] - wanted[k]) < 1e-6 for k in wanted)


def test_no_items_no_documents_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", 3)], "doc_id long, text string, benchmark_hits int")
    none = spark.createDataFrame([], ITEMS)
    assert [r.benchmark_hits for r in find_benchmark_items(docs, none).collect()] == [[]]
    one = spark.createDataFrame([(5, "B c, d e f")], ITEMS)
    assert [(h.item_id, h.start) for r in find_benchmark_items(docs, one).collect() for h in r.benchmark_hits] == [(5, 1)]
    assert find_benchmark_items(docs.limit(0), one).count() == 0
