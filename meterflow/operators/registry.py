"""Checks of the meter registry and of how it covers the readings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow.operators.joins import registered
from meterflow.operators.similar_text import similar_texts

# Registry text fields whose spellings are compared.
TEXT_FIELDS = ("city", "district", "facility")


def count_meters(registry: DataFrame) -> DataFrame:
    """One row: registry rows with a meter number, and distinct meter numbers."""
    return registry.agg(
        F.count("ssno").alias("registry_rows"), F.countDistinct("ssno").alias("meters")
    )


def distinct_meters(registry: DataFrame) -> DataFrame:
    """Each registered meter once, with its registry rows and distinct owners."""
    return (
        registered(registry)
        .groupBy("ssno")
        .agg(
            F.count(F.lit(1)).alias("registry_rows"),
            F.countDistinct("userId").alias("owners"),
        )
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that are NULL or occur on more than one row, with counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def reading_meters(readings: DataFrame) -> DataFrame:
    """Distinct non-NULL meters of the readings, with reading counts and date range.

    Aggregated map-side first, so a hot meter costs one row per task.
    """
    return (
        readings.where(F.col("ssno").isNotNull())
        .groupBy("ssno")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def unregistered_meters(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Meters that send readings but have no registry row."""
    return reading_meters(readings).join(
        registered(registry).select("ssno"), "ssno", "left_anti"
    )


def never_read_meters(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered meters with no reading, with their registry row counts."""
    read = reading_meters(readings).select("ssno")
    return (
        registered(registry)
        .groupBy("ssno")
        .agg(F.count(F.lit(1)).alias("registry_rows"))
        .join(read, "ssno", "left_anti")
    )


@F.pandas_udf(StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    """Trim, collapse inner white space to one space, then full Unicode case folding.

    Case folding has no locale, so dotless ı stays distinct from i.
    """
    return values.map(lambda s: None if s is None else " ".join(s.split()).casefold())


def text_variants(registry: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Registry names spelled several ways that differ only in white space or case.

    One row per (field, norm) with more than one distinct raw value: the raw
    spellings sorted by code point, and the registry rows having any of them.
    Normalization runs once per distinct value, not once per row.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    values = (
        registry.select(F.expr(f"stack({len(fields)}, {pairs}) AS (field, raw)"))
        .where(F.col("raw").isNotNull())
        .groupBy("field", "raw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        values.withColumn("norm", fold_spelling(F.col("raw")))
        .groupBy("field", "norm")
        .agg(
            F.count(F.lit(1)).alias("_spellings"),
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("_spellings") > 1)
        .select("field", "norm", "spellings", "rows")
    )


def facility_name_matches(registry: DataFrame, letters_an_edit: int = 10) -> DataFrame:
    """Pairs of facility names that differ by a few letters: perhaps one facility, typed in twice.

    Names are compared as ``text_variants`` normalizes them; NULL and empty ones are left out. A pair may
    differ by one letter for every ``letters_an_edit`` of the longer name. ``rows_a`` and ``rows_b`` count the registry rows
    with each name, and ``same_facility_id`` tells whether two of them hold the same code.
    """
    raw = registry.where("facility IS NOT NULL").groupBy("facility", "facility_id").agg(F.count(F.lit(1)).alias("rows"))
    spellings = raw.select("facility").distinct().withColumn("name", fold_spelling(F.col("facility")))
    named = raw.join(spellings.where("name <> ''"), "facility").groupBy("name", "facility_id").agg(F.sum("rows").alias("rows"))
    pairs = similar_texts(named, "name", letters_an_edit)
    codes = named.where("facility_id IS NOT NULL").select("name", "facility_id")
    shared = (
        pairs.select("a", "b").join(codes.withColumnRenamed("name", "a"), "a")
        .join(codes.withColumnRenamed("name", "b"), ["b", "facility_id"])
        .select("a", "b", F.lit(True).alias("same")).distinct()
    )
    rows = named.groupBy("name").agg(F.sum("rows").alias("rows"))
    return (
        pairs.join(shared, ["a", "b"], "left")
        .join(rows.select(F.col("name").alias("a"), F.col("rows").alias("rows_a")), "a")
        .join(rows.select(F.col("name").alias("b"), F.col("rows").alias("rows_b")), "b")
        .select(
            F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "rows_a", "rows_b",
            F.coalesce("same", F.lit(False)).alias("same_facility_id"),
        )
    )
