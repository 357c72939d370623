"""Judging URLs by rules, and by how much they read like accepted or rejected ones.

Two character models are learned from the URLs that rules decide, one for
those allowed and one for those blocked. Each predicts a character from up to three
before it, backing off to shorter contexts where a longer one was seldom seen.
The mean log-likelihood difference per character judges all other URLs; its
limit is set on ruled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, one sign for all digits, and signs common in URLs; anything else is one more sign.
SIGNS = "abcdefghijklmnopqrstuvwxyz0.-/_?=&%:~+#"
SIZE = len(SIGNS) + 1
_CONTEXT = 3
_HELD_BACK = 5
_BIN = 0.01

_CODES = bytes(
    SIGNS.index(c) if c in SIGNS else SIGNS.index("0") if c.isdigit() and c.isascii() else SIZE - 1
    for c in (chr(b).lower() if b < 128 else "\0" for b in range(256))
)


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or block URLs of a host and its subdomains whose path begins with ``path``."""

    allow: bool
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (name, allow) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<name:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow"))).otherwise(found)
    return found


def _grams(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every character with the three before it, and where each URL begins. URLs end with a sign of their own."""
    codes = [bytes([SIZE - 1] * _CONTEXT) + (u or "").encode().translate(_CODES) + bytes([SIZE - 1]) for u in urls]
    flat = np.frombuffer(b"".join(codes), np.uint8).astype(np.int64)
    sizes = np.array([len(c) for c in codes])
    ends = np.cumsum(sizes)
    grams = sum(np.roll(flat, k) * SIZE**k for k in range(_CONTEXT + 1))
    inside = np.ones(len(flat), bool)
    for k in range(_CONTEXT):
        inside[ends - sizes + k] = False
    lengths = sizes - _CONTEXT
    return grams[inside], np.cumsum(lengths) - lengths


def predictions(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each last character after each context, from counts of all four-character runs.

    A context that was followed by t different characters in n places gives the
    shorter context a weight of t / (n + t).
    """
    shorter = np.full(SIZE, 1 / SIZE)
    for k in range(_CONTEXT + 1):
        own = counts.reshape(-1, *[SIZE] * (k + 1)).sum(axis=0)
        total, kinds = own.sum(axis=-1, keepdims=True), (own > 0).sum(axis=-1, keepdims=True)
        kinds = np.maximum(kinds, 1)
        shorter = (own + kinds * shorter) / (total + kinds)
    return np.log(shorter).ravel()


def learn_difference(ruled: DataFrame) -> np.ndarray:
    """Log-likelihood of being allowed less that of being blocked, by four-character run, from (url, allow)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            allow = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            urls = np.array(batch.column(0).to_pylist(), object)
            for side in (True, False):
                if (allow == side).any():
                    cells, n = np.unique(_grams(list(urls[allow == side]))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([side] * len(cells)), pa.array(n.astype(np.int64))], ["cell", "allow", "n"])

    found = ruled.select("url", "allow").mapInArrow(count, "cell bigint, allow boolean, n bigint")
    both = found.groupBy("cell").agg(F.sum(F.when(F.col("allow"), F.col("n"))).alias("a"), F.sum(F.when(~F.col("allow"), F.col("n"))).alias("b"))
    table = both.fillna(0).toPandas()  # SIZE ** 4 rows at most
    sides = []
    for side in ("a", "b"):
        counts = np.zeros(SIZE ** (_CONTEXT + 1))
        counts[table["cell"].to_numpy(np.int64)] = table[side]
        sides.append(predictions(counts))
    return (sides[0] - sides[1]).astype(np.float32)


def with_difference(urls: DataFrame, difference: np.ndarray) -> DataFrame:
    """Adds ``score`` to rows with a ``url``: the mean difference per character."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grams, starts = _grams(batch.column(batch.schema.get_field_index("url")).to_pylist())
                sizes = np.diff(np.r_[starts, len(grams)])
                score = np.add.reduceat(difference[grams].astype(float), starts) / sizes
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return urls.mapInArrow(measure, urls.withColumn("score", F.lit(0.0)).schema)


def calibrate(scored: DataFrame) -> float:
    """The limit that splits allowed and blocked URLs best, both sides weighing the same; minus infinity without both."""
    bins = scored.groupBy(F.floor(F.col("score") / _BIN).alias("bin")).agg(
        F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")
    ).orderBy("bin").collect()  # scores lie between the least and largest log-probability difference
    allowed, blocked = sum(b.allowed for b in bins), sum(b.blocked for b in bins)
    if not allowed or not blocked:
        return -np.inf
    best, limit, left_allowed, left_blocked = 1.0, -np.inf, 0, 0
    for b, after in zip(bins, [*bins[1:], None]):
        left_allowed, left_blocked = left_allowed + b.allowed, left_blocked + b.blocked
        right = left_blocked / blocked + 1 - left_allowed / allowed
        if right > best:
            best, limit = right, ((b.bin + 1) + (after.bin if after else b.bin + 1)) / 2 * _BIN
    return float(limit)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``id_column``, host, path, rule, verdict (allow or block) and score.

    The longest fitting rule decides. Other URLs are allowed if their score
    reaches the calibrated limit; without both allowed and blocked URLs to
    learn from, all are. Whole URLs are scored, with scheme, query and fragment.
    A null URL is scored as an empty one. Repeated rows each give a row.
    """
    host, path = host_and_path(F.coalesce(F.col(url_column), F.lit("")))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = rows.where("rule IS NOT NULL").select("url", F.col("rule.allow").alias("allow"))
    held_back = F.pmod(F.xxhash64("url"), F.lit(_HELD_BACK)) == 0
    difference = learn_difference(ruled.where(~held_back))
    limit = calibrate(with_difference(ruled.where(held_back), difference))
    scored = with_difference(rows, difference)
    allowed = F.coalesce("rule.allow", F.col("score") >= limit)
    return scored.select(
        F.col("id").alias(id_column), "host", "path", F.col("rule.name").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "score",
    )
