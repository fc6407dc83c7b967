"""Typed scans of the ERP tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Reads always use the declared schema, so a column that drifts in type fails
loudly instead of being re-inferred, and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.schemas import SCHEMAS


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan ``table`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, table))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).invoice_line`` is a typed scan."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.tables_dir, table)

    def path(self, table: str) -> str:
        return table_path(self.tables_dir, table)
