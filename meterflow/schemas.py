"""Fixed schemas of the meter tables and the summary tables.

Every table is one flat struct. Column names, order and types are part of the
contract with downstream readers, so they are declared here once and applied on
every read and write instead of being inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def struct(columns: str) -> StructType:
    """Build a nullable StructType from "name type, name type, ..." text."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.lower()], True))
    return StructType(fields)


def ddl(schema: StructType) -> str:
    """Spark DDL text of a schema, for messages and tests."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


# Loaded meter readings: cumulative active, inductive and capacitive registers.
READINGS = struct(
    "id bigint, date timestamp_ntz, active double, inductive double, capacitive double, "
    "hno bigint, ssno bigint, facility_id int, createdAt timestamp_ntz, updatedAt timestamp_ntz"
)

# Meter registry: meter -> owner, facility and location. It has no key.
REGISTRY = struct(
    "service_point_number bigint, ssno bigint, city string, district string, facility string, "
    "meter_id bigint, userId int, facility_id bigint, adress_id bigint, os_username bigint"
)

# Owners referenced by the registry.
USERS = struct("id bigint, username string, createdAt timestamp_ntz, updatedAt timestamp_ntz")

# Owner ids that were deleted (new_id NULL) or renumbered.
OWNER_CHANGES = struct("old_id bigint, new_id bigint, changed_at timestamp_ntz")

# Arrival feed of readings that are not loaded yet (at-least-once delivery).
FEED = struct(
    "message_id bigint, received_at timestamp_ntz, ssno bigint, date timestamp_ntz, "
    "active double, inductive double, capacitive double, hno bigint, facility_id int"
)

# The three cumulative registers, in the order readings store them.
REGISTERS = ("active", "inductive", "capacitive")

_REPORT_DDL = (
    "facility string, district string, date timestamp_ntz, active double, capacitive double, "
    "inductive double, ssno bigint, userId int, active_cons double, inductive_cons double, "
    "capacitive_cons double"
)
_RATIO_DDL = "inductive_ratio double, capacitive_ratio double, penalized boolean"
_STAMPS_DDL = "createdAt timestamp_ntz, updatedAt timestamp_ntz"

# Hourly and daily consumption report. Registers run active, capacitive, inductive;
# consumptions run active, inductive, capacitive.
REPORT = struct(_REPORT_DDL)
# Weekly and monthly report: the same plus reactive ratios and the penalty flag.
RATIO_REPORT = struct(f"{_REPORT_DDL}, {_RATIO_DDL}")

REPORT_COLUMNS = tuple(REPORT.fieldNames())
RATIO_COLUMNS = ("inductive_ratio", "capacitive_ratio", "penalized")

# Stored summaries: the report plus a generated id and two bookkeeping times.
SUMMARY = struct(f"id bigint, {_REPORT_DDL}, {_STAMPS_DDL}")
RATIO_SUMMARY = struct(f"id bigint, {_REPORT_DDL}, {_RATIO_DDL}, {_STAMPS_DDL}")

# All four summaries in one frame, tagged by grain; day and hour rows have NULL ratios.
ALL_SUMMARIES = struct(f"grain string, id bigint, {_REPORT_DDL}, {_RATIO_DDL}, {_STAMPS_DDL}")

# Compacted readings: one row per meter and calendar hour with register maxima.
HOURLY_MAXIMA = struct(
    "ssno bigint, hour_start timestamp_ntz, max_date timestamp_ntz, max_active double, "
    "max_inductive double, max_capacitive double, readings bigint"
)

# Register maxima per meter, grain and bucket (see functions.bucket_number).
GRAIN_SNAPSHOTS = struct(
    "ssno bigint, grain string, bucket bigint, date timestamp_ntz, active double, "
    "inductive double, capacitive double"
)
