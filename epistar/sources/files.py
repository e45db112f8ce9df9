"""File readers. Every reader takes an explicit schema; nothing is inferred.

CSV written by ``epistar.sinks`` is lossless for text: NULL is an empty field and an empty
value is ``""``, quotes are doubled, and blanks and line breaks of any kind are kept. The
readers below use the same conventions (``CSV_TEXT_OPTIONS``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epistar.schemas import REPORT_COLUMNS, REPORT_SCHEMA

# How files without quoting mark NULL.
CSV_NULL = "\\N"
# Reading conventions. An empty field is NULL whatever ``nullValue`` is, so it is set to text that no file holds.
CSV_TEXT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\x00null\x00",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def scan_csv_headerless(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType, recursive: bool = True
) -> DataFrame:
    """Read headerless CSV files under ``paths`` (recursively) by position into ``schema``.

    There is no quote or escape character: every line is split at every comma and each
    character is data, so a double quote stays in its value. ``\\N`` reads as NULL and an
    empty field as empty text; missing trailing fields are NULL. Lines are read with
    Spark's text source, so large files still split across tasks.
    """
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(paths)
    fields = F.split(F.col("value"), ",", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        value = F.when(raw != F.lit(CSV_NULL), raw)
        if field.dataType.simpleString() != "string":
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return lines.select(*cols)


def scan_csv_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    recursive: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row and double-quoted fields, checking the header.

    Every file's header must name ``schema``'s columns in order, else the read fails when
    it runs (Spark's header check, with ``enforceSchema`` off). ``multi_line`` keeps line
    breaks inside quoted values; it stops Spark from splitting a file, so leave it on for
    dimensions and off for large inputs known to have none.
    """
    reader = (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", str(recursive).lower())
        .schema(schema)
    )
    return reader.csv(paths)


def scan_csv_gzip(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """Read gzip-compressed headerless CSV (codec taken from the ``.gz`` extension).

    Quoted values may hold commas, quotes and line breaks. Gzip files are not splittable,
    so each file is read by one task.
    """
    return (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("header", "false")
        .option("multiLine", "true")
        .schema(schema)
        .csv(paths)
    )


def scan_parquet_partitioned(
    spark: SparkSession,
    root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    key: str = "dateannounced",
    schema: StructType = REPORT_SCHEMA,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Read Parquet partitioned by ``key`` folders, recovering ``key`` as a typed column.

    With a range, only rows whose key lies in [start, end] are read and the filter prunes
    whole partition folders; without one, all rows, NULL keys included.
    """
    df = spark.read.schema(schema).parquet(root).select(*columns)
    if start is not None:
        df = df.where(F.col(key) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(key) <= F.lit(end))
    return df
