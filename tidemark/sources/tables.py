"""Reading the estate tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.context import use_utc
from tidemark.sources.schemas import SCHEMAS, struct_of


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, columns pruned by the query)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but fail when the stored table lacks a declared column.

    Only the file footers are read for the check; the data scan stays lazy.
    """
    use_utc(spark)
    declared = struct_of(name)
    stored = spark.read.parquet(table_path(data_dir, name))
    present = set(stored.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks declared columns: {', '.join(missing)}")
    return spark.read.schema(declared).parquet(table_path(data_dir, name))
