"""Relational sources read in parallel ranges of an integer column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` ranges of ``column``.

    The bounds only set the range strides: Spark's first range also takes values below
    ``lower_bound`` and NULLs, and its last range values above ``upper_bound``, so every row
    is read exactly once whatever the bounds. Filters on the result are sent to the database
    as WHERE clauses where the dialect allows.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
