"""Scans of the meter tables with their fixed schemas.

A scan never infers types from the data. It compares the footer of every
Parquet file with the declared schema and fails on any difference in column
names, order or types, then reads with the declared schema so that Catalyst can prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterflow import schemas
from meterflow.schemas import ddl


class SchemaMismatch(ValueError):
    """The files of a table do not carry the table's declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


#: Files found to have a schema, so that later scans of a table check new files only.
_checked: set[tuple[str, str]] = set()


def read_if_written(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``; None if it does not exist yet. Any other error is raised."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


#: With more new files than this, Spark tasks look at the footers first.
FEW_FILES = 64


def unconfirmed_files(spark: SparkSession, files: list[str], schema: StructType) -> list[str]:
    """Those of ``files`` (URIs) that a task can't confirm to have ``schema``.

    Tasks read footers only. A file that they can't open, for instance on storage that only
    Spark's own readers know, is returned as well.
    """
    expected = _shape(schema)

    def confirmed(file: str) -> bool:
        try:
            storage, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            with storage.open_input_file(path) as opened:
                return _shape(from_arrow_schema(parquet.read_schema(opened), prefer_timestamp_ntz=True)) == expected
        except (OSError, ValueError, TypeError, pa.ArrowException):
            return False

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[not confirmed(f) for f in batch["file"]]]

    tasks = min(len(files) // FEW_FILES + 1, 4 * spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame(pd.DataFrame({"file": files}), "file string").repartition(tasks)
    return [row.file for row in paths.mapInPandas(others, "file string").collect()]


def read_fixed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if the files disagree.

    Each file's own footer is compared, so one incomplete file among others is
    an error too; no row is read for that, and files seen before are not
    looked at again. Footers of many files are read by Spark tasks, and only the files that these
    can't confirm are opened here. Files in subfolders belong to the table too (appended
    loads live in folders of their own).
    """
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    expected = ddl(schema)
    new = [f for f in rows.inputFiles() if (f, expected) not in _checked]

    def check(file: str) -> None:
        found = spark.read.parquet(unquote(file)).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(f"{unquote(file)}: columns are ({ddl(found)}), expected ({expected})")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(check, unconfirmed_files(spark, new, schema) if len(new) > FEW_FILES else new))
    _checked.update((f, expected) for f in new)
    return rows


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """The loaded readings, one row per reading as inserted."""
    return read_fixed(spark, path, schemas.READINGS)


def scan_registry(spark: SparkSession, path: str) -> DataFrame:
    """The meter registry, repeated rows included."""
    return read_fixed(spark, path, schemas.REGISTRY)


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """The owners the registry refers to."""
    return read_fixed(spark, path, schemas.USERS)


def scan_owner_changes(spark: SparkSession, path: str) -> DataFrame:
    """Deleted (NULL new_id) and renumbered owner ids."""
    return read_fixed(spark, path, schemas.OWNER_CHANGES)


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """The arrival feed as a batch table (streams use ``streaming.feed_stream``)."""
    return read_fixed(spark, path, schemas.FEED)


@dataclass(frozen=True)
class Tables:
    """A folder holding the meter tables as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def readings(self) -> DataFrame:
        return scan_readings(self.spark, self.path("consumptions"))

    def registry(self) -> DataFrame:
        return scan_registry(self.spark, self.path("firm_list"))

    def users(self) -> DataFrame:
        return scan_users(self.spark, self.path("users"))

    def owner_changes(self) -> DataFrame:
        return scan_owner_changes(self.spark, self.path("owner_changes"))

    def feed(self) -> DataFrame:
        return scan_feed(self.spark, self.path("reading_feed"))
