"""Catalog tables written by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` in the session catalog if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def sink_catalog_table(
    df: DataFrame, table: str, mode: str = "overwrite", path: str | None = None
) -> None:
    """Write ``df`` to catalog table ``table`` (``db.name``), matching columns by name.

    An existing table keeps its column order: the input is reordered by name before the
    insert, and a missing column is an error. A new table is created from ``df``; with a
    ``path`` it is an external Parquet table over that folder. ``mode`` is ``overwrite`` or
    ``append``.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target = spark.table(table).columns
        missing = [c for c in target if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks columns {missing} of {table}")
        df.select(*target).write.insertInto(table, overwrite=(mode == "overwrite"))
        return
    if path:
        df.write.mode(mode).parquet(path)
        spark.catalog.createTable(table, path=path, source="parquet")
        return
    df.write.mode(mode).saveAsTable(table)


def ensure_table(spark: SparkSession, table: str, path: str, schema) -> None:
    """Register ``table`` over the Parquet folder ``path`` with ``schema`` if it is not registered.

    A folder kept from an earlier session is adopted as it is, so a catalog that does not
    outlive its session (the in-memory catalog) can be rebuilt over existing storage.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
