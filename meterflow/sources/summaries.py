"""Writing tables and summaries, and reading them back with their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name and type; missing ones become typed NULLs."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        col = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(
    df: DataFrame, path: str, schema: StructType | None = None, partition_by: str | None = None
) -> None:
    """Replace the Parquet table at ``path`` with ``df``, optionally one folder per
    value of ``partition_by`` so that readers filtering on it skip the rest.

    The old files are removed only when the job commits, and a job that stops
    halfway leaves no commit marker, so the next run replaces everything.
    """
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_summary(report: DataFrame, path: str, schema: StructType) -> None:
    """Replace a summary table: the report's rows by column name, with NULL
    ``createdAt`` and ``updatedAt``.

    Rows arrive clustered by meter and sorted newest first within each meter,
    so each file covers a narrow meter range and Parquet row-group statistics
    let a meter lookup skip the rest.
    """
    write_table(report, path, schema)


def read_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema."""
    return spark.read.schema(schema).parquet(path)
