"""Monthly consumption at every level of place and owner."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import registered
from meterflow.plans.analytics import corrected_monthly_consumption
from meterflow.schemas import REGISTERS

DIMENSIONS = ("city", "district", "facility", "userId")


def _at_level(chosen: tuple[str, ...], types: dict[str, str]) -> Column:
    """A meter's distinct registrations as seen at one level: other dimensions are NULL."""

    def masked(place: Column) -> Column:
        values = [place[d] if d in chosen else F.lit(None).cast(types[d]) for d in DIMENSIONS]
        return F.struct(F.lit(",".join(chosen)).alias("level"), *[v.alias(d) for v, d in zip(values, DIMENSIONS)])

    return F.array_distinct(F.transform("places", masked))


def consumption_cube(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Consumption, meters and penalized meters per month for every combination of city, district, facility and owner.

    ``level`` names the dimensions that a row is about; the others are NULL, which is also a value of its own
    within them. A meter counts once in a row, however many of its registrations fit.

    Meters registered at the same places are added up first. Only these sums are copied to the 16 levels.
    """
    places = registered(registry).groupBy("ssno").agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("places"))
    names = [f"{x}_cons" for x in REGISTERS]
    together = corrected_monthly_consumption(readings).join(places, "ssno").groupBy("places", "month").agg(
        *[F.sum(x).alias(x) for x in names], F.count("*").alias("meters"), F.count_if("penalized").alias("penalized_meters")
    )
    types = {d: registry.schema[d].dataType.simpleString() for d in DIMENSIONS}
    levels = [_at_level(chosen, types) for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    rows = together.withColumn("at", F.explode(F.flatten(F.array(*levels)))).select("at.*", "month", *names, "meters", "penalized_meters")
    return rows.groupBy("level", "month", *DIMENSIONS).agg(*[F.sum(x).alias(x) for x in [*names, "meters", "penalized_meters"]])
