"""Readers: CSV (with and without header, gzip), date-partitioned Parquet, catalog, JDBC."""

from epistar.sources.catalog import scan_catalog_table
from epistar.sources.files import (
    scan_csv_gzip,
    scan_csv_header,
    scan_csv_headerless,
    scan_parquet_partitioned,
)
from epistar.sources.jdbc import scan_jdbc_table

__all__ = [
    "scan_catalog_table",
    "scan_csv_gzip",
    "scan_csv_header",
    "scan_csv_headerless",
    "scan_jdbc_table",
    "scan_parquet_partitioned",
]
