"""Finding secrets with regular expressions behind a trigram index.

From each expression follows which trigrams a text must contain to match, as
a list of alternatives, each a set of trigrams. The index holds, for those
trigrams, the documents that contain them; intersecting its postings leaves
few candidates, and only they are matched. Expressions that need no trigram
are matched against every text.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import let

_MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. ``pattern`` may not look around or match an empty string.

    Matches whose ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = [
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
]


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any match contains whole; empty if none are sure."""
    runs: list[set[str]] = [{""}]  # each: the strings that one stretch of the match can be

    def walk(items) -> None:
        for code, value in items:
            strings = _plain([(code, value)])
            if code is op.SUBPATTERN and not strings:
                walk(value[3])
                continue
            joined = {a + b for a, b in product(runs[-1], strings)}
            if joined and len(joined) <= _MOST_STRINGS:
                runs[-1] = joined
            else:
                runs.append(strings or {""})

    walk(regex_parser.parse(pattern))
    useful = [r for r in runs if all(len(s) >= 3 for s in r)]
    if not useful:
        return []
    best = max(useful, key=lambda r: (min(map(len, r)), -len(r)))
    options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def _plain(items) -> set[str]:
    """The strings an expression without repeats can be, lower-case; empty if there are too many."""
    found = {""}
    for code, value in items:
        if code is op.LITERAL:
            more = {chr(value).lower()}
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif code is op.SUBPATTERN:
            more = _plain(value[3])
        elif code is op.BRANCH:
            parts = [_plain(x) for x in value[1]]
            more = set().union(*parts) if all(parts) else set()
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[:2] == (0, 1):
            more = _plain(value[2]) | {""}
        else:
            return set()
        found = {a + b for a, b in product(found, more)}
        if len(found) > _MOST_STRINGS:
            return set()
    return found


def trigram_index(docs: DataFrame, doc: Column, text: Column, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc) of the given lower-case trigrams over all texts."""
    lower = F.lower(text)
    present = let(lower, lambda t: F.filter(F.lit(trigrams), lambda g: F.contains(t, g)))
    return docs.select(F.explode(present).alias("trigram"), doc.alias("doc"))


def candidates(postings: DataFrame, needed: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents that can match, with the kinds to look for: the postings intersected for each rule."""
    found = postings.groupBy("doc").agg(F.collect_set("trigram").alias("trigrams"))

    def fits(options: list[frozenset[str]]) -> Column:
        has_all = lambda o: F.size(F.array_intersect("trigrams", F.lit(sorted(o)))) == len(o)
        return reduce(lambda a, b: a | b, map(has_all, options))

    kinds = F.array_compact(F.array(*[F.when(fits(options), F.lit(kind)) for kind, options in needed.items()]))
    return found.select("doc", kinds.alias("kinds")).where(F.size("kinds") > 0)


_CHUNK = 256


def running_sums(numbers: Column) -> Column:
    """The sums of an array's integers up to each of them.

    An array grows by copying it, so sums are taken within chunks and over the chunks'
    totals: the work stays near proportional to the length.
    """
    def of_few(few: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))
        add = lambda state, n: let(state["sum"] + n, lambda s: F.struct(s.alias("sum"), F.concat(state["out"], F.array(s)).alias("out")))
        return F.aggregate(few, start, add, lambda state: state["out"])

    def of_many(many: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(many) - 1) / _CHUNK).cast("int")), lambda k: of_few(F.slice(many, k * _CHUNK + 1, _CHUNK)))
        return let(chunks, lambda c: let(
            of_few(F.transform(c, lambda x: F.element_at(x, -1))),
            lambda before: F.flatten(F.transform(c, lambda x, k: F.transform(x, lambda n: n + F.coalesce(F.get(before, k - 1), F.lit(0))))),
        ))

    return let(numbers, lambda n: F.when(F.size(n) <= _CHUNK, of_few(n)).otherwise(of_many(n)))


def spans(text: Column, rule: SecretRule) -> Column:
    """Array of (start, end, kind) of all matches from left to right, in code points, end exclusive.

    The text between matches and the matches themselves give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    lengths = lambda a: F.transform(a, F.length)

    def place(parts: Column) -> Column:
        matched = parts["matched"]
        steps = F.transform(matched, lambda n, k: n + F.get(parts["between"], k))
        span = lambda end, k: F.struct((end - F.get(matched, k)).alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        every = F.transform(running_sums(steps), span)
        return F.filter(every, lambda s, k: F.get(parts["checked"], k) >= rule.min_length) if rule.min_length else every

    checked = found if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.struct(
        lengths(F.split(text, rule.pattern, -1)).alias("between"),
        lengths(found).alias("matched"),
        lengths(checked).alias("checked"),
    )
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.when(F.regexp(text, F.lit(rule.pattern)), let(parts, place)).otherwise(none)


def scan_secrets(
    docs: DataFrame, rules: list[SecretRule] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id_column`` and ``secrets``, an array of (start, end, kind) in order.

    Positions are code points, ends exclusive; equal starts come in the order
    of ``rules``. A null or empty text has no secrets. Rows equal in id and
    text share one index entry and get the same result each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text"))
    needed = {r.kind: options for r in rules if (options := required_trigrams(r.pattern))}
    trigrams = sorted({g for options in needed.values() for o in options for g in o})
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), key.alias("doc"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    no_kinds = F.array().cast("array<string>")
    if needed:
        kinds = candidates(trigram_index(docs, key, text, trigrams), needed)
        kinds = kinds.select(F.col("doc.id").alias("_id"), F.col("doc.text").alias("_text"), "kinds")
        same = F.col("doc.id").eqNullSafe(F.col("_id")) & (F.col("doc.text") == F.col("_text"))
        rows = rows.join(kinds, same, "left")
    else:
        rows = rows.withColumn("kinds", no_kinds)
    rank = {r.kind: k for k, r in enumerate(rules)}

    def found(r: SecretRule) -> Column:
        wanted = F.array_contains(F.coalesce("kinds", no_kinds), r.kind) if r.kind in needed else F.lit(True)
        ranked = lambda s: F.struct(s["start"], F.lit(rank[r.kind]).alias("rank"), s["end"], s["kind"])
        return F.transform(F.when(wanted, spans(F.col("text"), r)).otherwise(none), ranked)

    every = F.array_sort(F.flatten(F.array(*map(found, rules))))
    ordered = F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return rows.select(F.col("id").alias(id_column), ordered.alias("secrets"))


def written(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
