from collections import Counter

from corpora import SCHEMA, documents, sentences
from meterflow.llm.line_dedup import dedup_lines


def brute_force(rows):
    """Kept lines of each (id, text), by looking at every window in order."""
    unique = sorted({(r[0], r[1]) for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, kept = set(), {}
    for key in unique:
        lines = key[1].split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if "".join(window).strip(" ") and window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        kept[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return kept


def test_same_as_brute_force_with_odd_rows(spark):
    shared = sentences(9, 8)
    rows = documents()
    rows += [(200 + k, "\n".join([f"Own beginning {k}.", *shared[k % 3 :], f"Own end {k}."]), "s") for k in range(12)]
    got = dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(rows)
    want = Counter((r[0], r[1] if r[1] is None else expected[r[0], r[1]], r[2]) for r in rows)
    assert Counter((r.doc_id, r.text, r.source) for r in got) == want
    assert sum(r.n_removed_lines for r in got) > 50


def test_every_line_survives_somewhere(spark):
    rows = [(k, "\n".join(sentences(k % 4, 12)[k % 3 :]), "s") for k in range(30)]
    got = dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    lines = lambda texts: {x for t in texts for x in t.split("\n") if x}
    assert lines(r.text for r in got) == lines(r[1] for r in rows)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, starts int, row string")
    assert dedup_lines(docs).columns == ["doc_id", "text", "starts", "row", "n_removed_lines"]
    assert dedup_lines(docs).count() == 0
    rows = [(k, "a b\nc d\ne f", 5, "x", 9, 9) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts int, row string, cut int, _id int")
    got = sorted(dedup_lines(docs).collect())
    assert [r.text for r in got] == ["a b\nc d\ne f", "", ""]
    assert {(r.starts, r.row, r["cut"], r["_id"]) for r in got} == {(5, "x", 9, 9)}
