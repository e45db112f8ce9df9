"""Writers: date-partitioned Parquet, CSV (with and without header, single gzip file),
catalog tables and JDBC warehouse tables."""

from epistar.sinks.catalog import sink_catalog_table
from epistar.sinks.files import (
    sink_csv_header,
    sink_csv_headerless,
    sink_csv_single_gzip,
    sink_parquet_partitioned,
)
from epistar.sinks.jdbc import sink_warehouse_table

__all__ = [
    "sink_catalog_table",
    "sink_csv_header",
    "sink_csv_headerless",
    "sink_csv_single_gzip",
    "sink_parquet_partitioned",
    "sink_warehouse_table",
]
