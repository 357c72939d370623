import random
from urllib.parse import urlsplit

import numpy as np
from meterflow.llm import url_filter
from meterflow.llm.url_filter import UrlRule, judge_urls

RULES = [UrlRule(True, "good.example", "/"), UrlRule(False, "bad.example", "/"), UrlRule(True, "bad.example", "/docs/")]
SCHEMA = "page_id long, url string"


def made_up_urls(n):
    rng = random.Random(8)
    good, bad = ["guide", "history", "science", "garden"], ["casino", "bonus", "jackpot", "xxx"]
    for k in range(n):
        side = k % 2
        words = rng.choices(bad if side else good, k=2)
        host = rng.choice(["bad.example" if side else "good.example", f"site{k}.example"])
        yield k, f"https://www.{host}/{words[0]}/{words[1]}-{rng.randint(1, 999)}.html", not side


def test_unruled_urls_are_judged_like_ruled_ones(spark):
    rows = list(made_up_urls(1200))
    got = judge_urls(spark.createDataFrame([r[:2] for r in rows], SCHEMA), RULES).collect()
    kind = {k: good for k, _, good in rows}
    own = [r for r in got if r.rule is None]
    assert len(got) == 1200 and len(own) > 400
    assert np.mean([(r.verdict == "allow") == kind[r.page_id] for r in own]) > 0.95


def test_query_and_fragment_count(spark):
    rows = [(k, url.replace(".html", "").replace("/", "?q=").replace(":?q=?q=", "://")) for k, url, _ in made_up_urls(1200)]
    rules = [UrlRule(True, "good.example", ""), UrlRule(False, "bad.example", "")]
    kind = {k: good for k, _, good in made_up_urls(1200)}
    own = [r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect() if r.rule is None]
    assert len(own) > 400 and {r.path for r in own} == {""}
    assert np.mean([(r.verdict == "allow") == kind[r.page_id] for r in own]) > 0.95


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "no scheme", "HTTP://WWW.Good.Example", "http://good.example/A?b=/c#d", "x://notgood.example/", "x://a.bad.example/docs/1",
        "x://bad.example/docs", "x://bad.example?u=http://good.example/", "a://b://c/d", "x:///path", "x://É.example/ü\nz",
    ]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), RULES).collect()}
    assert [(got[k].host, got[k].path) for k in range(len(urls))] == [
        ("", ""), ("", ""), ("", ""), ("www.good.example", ""), ("good.example", "/A"), ("notgood.example", "/"), ("a.bad.example", "/docs/1"),
        ("bad.example", "/docs"), ("bad.example", ""), ("b:", "//c/d"), ("", "/path"), ("É.example", "/ü\nz"),
    ]
    assert [got[k].rule for k in (3, 4, 5, 6, 7, 8)] == [None, "good.example/", None, "bad.example/docs/", "bad.example/", None]
    assert urlsplit(urls[4]).path == got[4].path


def test_predictions_add_up(spark):
    counts = np.zeros(url_filter.SIZE**4)
    counts[[5, 900, 77_777]] = [3, 1, 8]
    sums = np.exp(url_filter.predictions(counts)).reshape(-1, url_filter.SIZE).sum(axis=1)
    assert np.allclose(sums, 1)


def test_without_anything_to_learn_from(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
    assert [r.verdict for r in judge_urls(spark.createDataFrame([(1, "x://y/z"), (1, None)], SCHEMA), RULES).collect()] == ["allow"] * 2
