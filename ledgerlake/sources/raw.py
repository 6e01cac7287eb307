"""Reading the landed sales export and the project's other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import RAW_SCHEMA, WORKBOOK_CELLS_SCHEMA, WORKBOOK_FILES_SCHEMA, same_columns


class SchemaMismatch(ValueError):
    """Raised when an input file's columns or types differ from the declaration."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a declared schema, rejecting files whose schema differs.

    Only the file footers are read for the check; the data scan stays lazy and
    keeps column pruning and filter pushdown.
    """
    actual = spark.read.parquet(path).schema
    if not same_columns(actual, schema):
        raise SchemaMismatch(
            f"{path}: expected {schema.simpleString()}, found {actual.simpleString()}"
        )
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines as landed: the eight export columns plus sheet and position."""
    return read_declared(spark, path, RAW_SCHEMA)


def read_workbook_cells(spark: SparkSession, path: str) -> DataFrame:
    """Decoded workbook cells, one row per non-empty cell."""
    return read_declared(spark, path, WORKBOOK_CELLS_SCHEMA)


def read_workbook_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded workbook files, one row with path and bytes per file."""
    return read_declared(spark, path, WORKBOOK_FILES_SCHEMA)


def raw_lines(spark: SparkSession, data_dir: str, name: str = "retail_raw") -> DataFrame:
    return read_raw(spark, table_path(data_dir, name))
