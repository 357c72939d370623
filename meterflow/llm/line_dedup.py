"""Removing passages that repeat across documents, by windows of three lines.

Every three consecutive lines form a window, identified by a 128-bit hash. Of
the windows that occur more than once in the whole corpus, the first occurrence
stays, in order of document id and position, and the lines that later ones
cover are removed. As an earlier copy of every removed line survives or was
itself removed for a still earlier one, no line text disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import indices, let

WINDOW = 3


def _kept_lines(lines: Column, starts: Column) -> Column:
    """Lines outside the windows that begin at ``starts`` (ascending): the gaps between them, joined."""
    n = F.size(starts)

    def gap(k: Column) -> Column:
        after = F.when(k == 0, F.lit(0)).otherwise(F.get(starts, k - 1) + WINDOW)
        until = F.when(k == n, F.size(lines)).otherwise(F.get(starts, k))
        return F.slice(lines, after + 1, F.greatest(until - after, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), n), gap))


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated three-line passages cut out of ``text_column``.

    All rows and columns stay, and n_removed_lines (long) is added, replacing a
    column of that name. A text without removed lines is unchanged, null
    included; one that only has removed lines becomes empty. Texts of fewer
    than three lines have no window. Windows of blank lines don't count. Rows
    equal in id and text are one document: they get the same result. Null ids
    come first in the order.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    windows = let(
        F.split(text_column, "\n"),
        lambda lines: F.transform(
            indices(F.size(lines) - (WINDOW - 1)),
            lambda i: let(
                F.slice(lines, i + 1, WINDOW),
                lambda w: F.struct(
                    i.alias("at"),
                    F.when(F.trim(F.array_join(w, "")) != "", F.xxhash64(w)).alias("a"),
                    F.xxhash64(F.lit(1), w).alias("b"),
                ),
            ),
        ),
    )
    found = docs.where(F.col(text_column).contains("\n")).select(key.alias("doc"), F.explode(windows).alias("w"))
    found = found.select("doc", "w.*").where("a IS NOT NULL")
    place = F.struct("doc", "at")
    repeated = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = (
        found.join(repeated.drop("last"), ["a", "b"])
        .where(place != F.col("first"))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set("at")).alias("starts"))
        .select(F.col("doc.id").alias("_id"), F.col("doc.text").alias("_text"), "starts")
    )
    row = docs.drop("n_removed_lines").select(F.struct("*").alias("row"))  # its names can't clash with others
    text = F.col("row")[text_column]
    same = F.col("row")[id_column].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text"))
    cut = let(F.split(text, "\n"), lambda lines: let(_kept_lines(lines, F.col("starts")), lambda kept: F.struct(
        F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).cast("bigint").alias("removed"))))
    joined = row.join(later, same, "left").select("row", F.when(F.col("starts").isNotNull(), cut).alias("cut"))
    new_text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(text)
    columns = [(new_text if c == text_column else F.col("row")[c]).alias(c) for c in row.schema["row"].dataType.names]
    return joined.select(*columns, F.coalesce("cut.removed", F.lit(0).cast("bigint")).alias("n_removed_lines"))
