"""Pairs of texts that differ by a few letters, found without comparing all with all.

If the longer text is cut into one piece more than the letters that may differ, at
least one piece stays as it is. So it stands in the shorter text as well, at nearly
the same place, and only pairs with such a piece are measured.

Texts that allow about as many edits use pieces of one length. The shorter text then
has one row for each of its letters, whatever the length of its partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many edits, measuring a pair again for every shared piece is quicker than removing repeated pairs first.
_FEW_EDITS = 7


def _group(edits: Column) -> Column:
    """The greatest power of two up to ``edits``, as its exponent: texts of one group use pieces of one length."""
    return F.length(F.bin(edits)) - 1


def _pieces(texts: DataFrame, letters_an_edit: int) -> DataFrame:
    """Adds ``least_edits``, the fewest of the row's ``group``, and ``size``, the letters of its pieces.

    Every text of the group has room for one such piece more than its edits.
    """
    least = F.expr("shiftleft(1, group)")
    size = F.floor(letters_an_edit * F.col("least_edits") / (F.col("least_edits") + 1)).cast("int")
    return texts.withColumn("least_edits", least).withColumn("size", size)


def similar_texts(texts: DataFrame, column: str, letters_an_edit: int = 10) -> DataFrame:
    """Pairs (a, b, distance) of different texts in ``column``, a being the lesser.

    ``distance`` is the least number of letters to insert, delete or replace; it is at most one
    for every ``letters_an_edit`` letters of the longer text. NULL texts have no pairs, repeated ones count once.
    """
    names = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    # A few names make many rows below: a given number of partitions keeps them from sharing one task.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.repartition(tasks).withColumn("length", F.length("text"))
    edits_of = lambda length: F.floor(length / letters_an_edit).cast("int")

    # Places are compared in steps of twice the group's fewest edits, so that a piece common to many texts
    # joins only those that have it nearby.
    step = 2 * F.col("least_edits")
    longer = (
        _pieces(names.withColumn("edits", edits_of(F.col("length"))).where("edits > 0").withColumn("group", _group(F.col("edits"))), letters_an_edit)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
        .withColumn("begin", F.floor(F.col("piece") * F.col("length") / (F.col("edits") + 1)).cast("int"))
        .withColumn("near", F.explode(F.sequence(
            F.floor(F.greatest(F.lit(0), F.col("begin") - F.col("edits")) / step), F.floor((F.col("begin") + F.col("edits")) / step)
        )))
        .select(
            F.col("text").alias("long_text"), F.col("length").alias("long_length"), "edits", "begin", "group", "near",
            F.expr("substring(text, begin + 1, size)").alias("part"),
        )
    )
    # The longer text decides how many edits are allowed. How long it can be follows from
    # the shorter one's length: at most its length * n / (n - 1).
    most = edits_of(F.floor(F.col("length") * letters_an_edit / (letters_an_edit - 1)))
    groups = F.sequence(_group(F.greatest(F.lit(1), edits_of(F.col("length")))), _group(F.col("most")))
    shorter = (
        _pieces(names.withColumn("most", most).where("most > 0").withColumn("group", F.explode(groups)), letters_an_edit)
        .where("length >= size")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
        .select("text", "length", "place", "group", F.floor(F.col("place") / step).alias("near"), F.expr("substring(text, place + 1, size)").alias("part"))
    )
    # Letters before the piece and letters after it each take as many edits as their numbers differ by.
    before = F.abs(F.col("place") - F.col("begin"))
    after = F.abs((F.col("length") - F.col("place")) - (F.col("long_length") - F.col("begin")))
    once = (F.col("length") < F.col("long_length")) | ((F.col("length") == F.col("long_length")) & (F.col("text") < F.col("long_text")))
    # Some pieces are in very many texts, so neither side is sent whole to every task.
    pairs = shorter.hint("merge").join(longer, ["group", "near", "part"]).where(once & (before + after <= F.col("edits")))
    distance = lambda x, y: F.expr(f"levenshtein({x}, {y}, edits)")
    few = pairs.where((F.col("edits") > _FEW_EDITS) | (distance("text", "long_text") >= 0))
    # Edits are aggregated, not a key, so that long texts are measured after this step and once for each pair.
    pairs = few.groupBy(F.least("text", "long_text").alias("a"), F.greatest("text", "long_text").alias("b")).agg(F.max("edits").alias("edits"))
    return pairs.withColumn("distance", distance("a", "b")).where("distance >= 0").select("a", "b", "distance")
