import re
from collections import Counter

from corpora import SCHEMA, documents, sentences
from meterflow.llm import queries, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    at = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(at)


def test_statistics_same_as_brute_force(spark):
    rows = documents() + [(900, "a b c a b c a b c d a b c # $$ <x>", "s"), (901, "x x x x x", "s")]
    got = quality_rules.with_statistics(spark.createDataFrame(rows, SCHEMA)).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.statistics[f] for f in fields) == counts(r.text), r.text


def _judged(spark, rows, labels):
    return queries.quality_judged(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )


def test_learned_rules_hold_on_documents_without_labels(spark):
    good = [" ".join(sentences(k, 12)) for k in range(150)]
    bad = [re.sub(r" ", " $$ ## ", " ".join(sentences(k, 8))) for k in range(150, 220)]
    bad += [" ".join(sentences(k, 12)).upper() for k in range(220, 300)]
    rows = [(k, text, "s") for k, text in enumerate(good + bad)]
    labels = [(k, int(k < 150), 0) for k, _, _ in rows if k % 2]
    got = _judged(spark, rows, labels).collect()
    wrong = [r.doc_id for r in got if (r.rule > 0) != (r.doc_id >= 150)]
    assert len(wrong) <= 3


def test_no_labels_no_rules(spark):
    rows = documents()
    assert {r.rule for r in _judged(spark, rows, []).collect()} == {0}
    assert {r.rule for r in _judged(spark, rows, [(1, 1, 0), (2, None, None)]).collect()} == {0}
    assert _judged(spark, [], []).count() == 0
