"""Decision lists that tell good documents from bad ones, learned by sequential covering.

A rule is a conjunction of thresholds on text statistics that covers mostly
bad documents. Rules are grown one threshold at a time for the largest
information gain, pruned on held-back labels, and what a rule covers is set
aside before the next is sought. The list becomes one Spark conditional
expression, so it reads like a rule book and runs inside generated code.

Only counts by feature and quantile reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import indices, let, words

SYMBOLS = "[#*$%&|<>]"
#: Shares and lengths that don't depend on how long a text is, from its counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _covered_words(w: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more."""
    windows = F.array_sort(F.transform(
        indices(F.size(w) - 2),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")),
    ))

    def repeated(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda a, x: a + x)

    return let(windows, lambda s: let(repeated(s), covered))


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the struct columns ``statistics``, a text's counts, and ``features``, their ratios.

    They replace columns of those names. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    count = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _covered_words(w).alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ))
    more = F.struct(
        count(SYMBOLS).alias("n_symbols"), count("[A-Z]").alias("n_upper"),
        count("[0-9]").alias("n_digits"), count(r"[.,;:!?]").alias("n_marks"),
    )
    counts = let(F.struct(of_words.alias("w"), of_lines.alias("l"), more.alias("m")), lambda s: F.struct(
        *[s["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
        *[s["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
        *[s["m"][c].alias(c) for c in ("n_symbols", "n_upper", "n_digits", "n_marks")],
    ))
    ratio = lambda s, a, b: s[a] / F.greatest(s[b], F.lit(1))
    both = let(counts, lambda s: F.struct(
        s.alias("statistics"), F.struct(*[ratio(s, *of).alias(f) for f, of in FEATURES.items()]).alias("features")
    ))
    out = docs.drop("statistics", "features")
    return out.select("*", both.alias("features")).select(
        *out.columns, F.col("features.statistics").alias("statistics"), F.col("features.features").alias("features")
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(f"features.{self.feature}")
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def decision(rules: list[Rule]) -> Column:
    """Number of the first rule that fits, from 1; 0 if none does."""
    numbered = reversed(list(enumerate(rules, 1)))
    return reduce(lambda rest, rule: F.when(covers(rule[1]), rule[0]).otherwise(rest), numbered, F.lit(0))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about covered bad documents when a rule narrows."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(
    labelled: DataFrame,
    bad_column: str = "bad",
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_covered: int = 5,
    steps: int = 24,
) -> list[Rule]:
    """Rules on the ``features`` of ``labelled`` for the rows whose boolean ``bad_column`` is true.

    Thresholds lie midway between quantiles of each feature among bad and good rows. A third
    of the rows, by a hash of their features, is held back for pruning: a rule
    must be right for ``min_precision`` of what it covers there. Rows with a
    null label are left out. Without bad rows there are no rules.
    """
    rows = labelled.where(F.col(bad_column).isNotNull()).select(F.col(bad_column).alias("bad"), "features")
    rows = rows.withColumn("held", F.pmod(F.xxhash64("features"), F.lit(3)) == 0).cache()
    features = rows.schema["features"].dataType.names
    try:
        at = [k / steps for k in range(steps + 1)]
        sides = rows.groupBy("bad").agg(*[F.percentile_approx(f"features.{f}", at, 1000).alias(f) for f in features]).collect()
        seen = {f: sorted({x for side in sides for x in side[f] or []}) for f in features}
        cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in seen.items()}
        rules: list[Rule] = []
        if not any(cuts.values()):
            return rules
        left = rows
        while len(rules) < max_rules:
            rule = _grow(left.where("NOT held"), cuts, max_conditions, min_covered)
            rule = _prune(left.where("held"), rule, min_precision)
            if not rule:
                break
            rules.append(rule)
            left = left.where(~covers(rule))
        return rules
    finally:
        rows.unpersist()


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int, min_covered: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        step = lambda f: F.size(F.filter(F.lit(cuts[f]).cast("array<double>"), lambda x: x < F.col(f"features.{f}")))
        places = F.array(*[F.struct(F.lit(f).alias("feature"), step(f).alias("step")) for f in cuts if cuts[f]])
        counted = (
            rows.where(covers(rule)).select("bad", F.explode(places).alias("at")).groupBy("at.feature", "at.step")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        )
        best, best_gain = None, 0.0
        for f in cuts:
            own = [r for r in counted if r.feature == f]
            bad, good = sum(r.bad for r in own), sum(r.good for r in own)
            if not good or not bad:
                continue
            for k, threshold in enumerate(cuts[f]):
                over = [sum(r[c] for r in own if r.step > k) for c in ("bad", "good")]
                for above, (b, g) in ((True, over), (False, [bad - over[0], good - over[1]])):
                    gain = _gain(b, g, bad, good)
                    if b >= min_covered and gain > best_gain:
                        best, best_gain = Condition(f, above, float(threshold)), gain
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(held: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The beginning of the rule that tells best on held-back rows; empty if none is precise enough."""
    if not rule:
        return ()
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    counts = held.agg(*[
        F.count_if(covers(p) & (F.col("bad") if bad else ~F.col("bad"))) for p in parts for bad in (True, False)
    ]).first()
    worth = []
    for k, part in enumerate(parts):
        bad, good = counts[2 * k], counts[2 * k + 1]
        if bad and bad / (bad + good) >= min_precision:
            worth.append(((bad - good) / (bad + good), bad, part))
    return max(worth, key=lambda x: x[:2])[2] if worth else ()
