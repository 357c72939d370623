"""Approximate fleet statistics with mergeable sketches and bounded-error quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import registered

# HLL sketch size (log2 of buckets): relative standard error about 1.6%, and
# exact counting below a few hundred distinct values.
HLL_LG_K = 12
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all readings that makes a meter heavy, in percent.
HEAVY_SHARE_PCT = 1.0


def distinct_meters_by_district(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimated distinct reading meters per registry district (NULL district a group).

    Readings are first reduced map-side to their distinct meters, then each
    district's meters feed an HLL sketch; sketches can be stored and merged
    with ``hll_union_agg`` for dashboards over several days or fleets.
    """
    meters = readings.where(F.col("ssno").isNotNull()).select("ssno").distinct()
    districts = registered(registry).select("ssno", "district").distinct()
    return (
        districts.join(meters, "ssno", "inner")
        .groupBy("district")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ssno", HLL_LG_K)).alias("meters_estimate"))
    )


def consumption_quantiles(rows: DataFrame, value: str, by: str) -> DataFrame:
    """n and approximate 50th, 90th and 99th percentiles of ``value`` per ``by``."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.where(F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            by, "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def heavy_meters(readings: DataFrame, share_pct: float = HEAVY_SHARE_PCT) -> DataFrame:
    """Meters (NULL meter as one) sending at least ``share_pct`` percent of all readings.

    Per-meter counts are combined map-side, so the shuffle carries one row per
    meter and task; the total is a scalar subquery over those counts.
    """
    counts = readings.groupBy("ssno").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    share = F.col("_n") * F.lit(100.0) / total
    return counts.select("ssno", share.alias("share_pct")).where(
        F.col("share_pct") >= F.lit(share_pct)
    )
