"""Catalog tables: read by database and name, with their stored columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read ``database.table`` from the session catalog.

    An unknown database or table raises an ``AnalysisException``; it is never an empty result.
    """
    return spark.table(f"`{database}`.`{table}`")
