import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from corpora import SCHEMA, TOKENIZER, documents
from meterflow.llm import tokenizer_alignment as alignment

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def plain_tokens(texts):
    """(ids and byte ranges of A, of B) for each text; None where a tokenizer changes the bytes."""
    a, b = Tokenizer.from_file(TOKENIZER), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {level.pre_tokenize_str(chr(k))[0][0]: k for k in range(128)}

    def of_a(token):  # the bytes of a token of this vocabulary, through its own alphabet
        return bytes(alignment._byte_of()[c] for c in token)

    assert all(alignment._byte_of()[c] == k for c, k in byte_of.items())

    def of_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield None
            continue
        sides = []
        for ids, to_bytes in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: of_a(a.id_to_token(i))), (b.encode(text), of_b)):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at := at + len(to_bytes(i))))
            sides.append((own, b"".join(map(to_bytes, ids))))
        whole = (" " + text).encode()
        yield tuple(own for own, _ in sides) if sides[0][1] == whole == sides[1][1] else None


def expected(texts):
    cut = list(plain_tokens(texts))
    links = [[(i, j) for i, s, e in t[0] for j, u, v in t[1] if s < v and u < e] if t else [] for t in cut]
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for tokens, own in zip(cut, links):
        groups = ""
        if tokens:
            ends = sorted({e for *_, e in tokens[0]} & {e for *_, e in tokens[1]})
            part = lambda side, lo, hi: ",".join(str(i) for i, s, e in side if lo <= s and e <= hi)
            groups = ";".join(part(tokens[0], lo, hi) + "|" + part(tokens[1], lo, hi) for lo, hi in zip([0, *ends], ends))
        yield (
            *(len(side) for side in tokens or ([], [])), len(groups.split(";")) if groups else 0, len(own),
            sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), groups,
        )


FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def _rows():
    rng = random.Random(3)
    bits = ["a", "the", "ing", " ", " ", "\n", "\t", "é", "ü", "▁", "\U0001f642", "'s", "12", "<s>", "<|endoftext|>", "\x00", " ", "日本", "  "]
    rows = [r for r in documents(n=25) if len(r[1] or "") < 6000]
    return rows + [(5000 + k, "".join(rng.choices(bits, k=rng.randint(1, 12))), "s") for k in range(150)]


def test_same_as_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = Counter((r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows])))
    got = alignment.align_tokenizers(docs, TOKENIZER, PIECES).collect()
    assert Counter((r.doc_id, *(r[c] for c in FIELDS)) for r in got) == want
    digests = alignment.align_tokenizers(docs, TOKENIZER, PIECES, digest=True).collect()
    assert Counter(r.groups for r in digests) == Counter(w[-1] and hashlib.sha256(w[-1].encode()).hexdigest() for w in want.elements())


def test_merges_in_several_rounds(spark, monkeypatch):
    """With few runs to a merge, sums pass through more than one."""
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(9)
    monkeypatch.setattr(alignment, "_FAN_IN", 3)
    got = alignment.align_tokenizers(docs, TOKENIZER, PIECES).collect()
    assert Counter((r.doc_id, *(r[c] for c in FIELDS)) for r in got) == Counter((r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows])))


def test_forgotten_words_and_empty_tables(spark):
    small, large = alignment.Aligner(TOKENIZER, PIECES, most_words=5), alignment.Aligner(TOKENIZER, PIECES)
    joined = lambda parts: [b"".join(p.links for p in parts), ";".join(p.groups for p in parts)]
    texts = [text for _, text, _ in documents()]
    for text, parts in zip(texts, large.align(texts)):
        assert joined(small.align([text])[0]) == joined(parts)
    for texts in ([], [(1, None, None), (2, "", None)]):
        got = alignment.align_tokenizers(spark.createDataFrame(texts, SCHEMA), TOKENIZER, PIECES).collect()
        assert [tuple(r) for r in sorted(got)] == [(k, 0, 0, 0, 0, 0, 0, "") for k, *_ in texts]
