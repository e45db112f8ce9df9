"""File writers. CSV output is lossless for text (see ``epistar.sources.files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epistar.sources.files import CSV_TEXT_OPTIONS

# Writer-side CSV options: empty text is written quoted, so it reads back as empty, not NULL.
CSV_WRITE_OPTIONS = {**CSV_TEXT_OPTIONS, "nullValue": "", "emptyValue": '""'}
del CSV_WRITE_OPTIONS["mode"]

# Write modes of the partitioned Parquet sink.
PARQUET_MODES = ("overwrite", "partitions", "append")


def sink_parquet_partitioned(
    df: DataFrame,
    path: str,
    key: str = "dateannounced",
    mode: str = "overwrite",
    compression: str = "gzip",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet with one folder per value of ``key``.

    Modes: ``overwrite`` replaces everything under ``path``; ``partitions`` replaces only the
    folders of key values present in ``df`` and leaves the others as they were; ``append``
    adds files. NULL keys go to Spark's default-partition folder and read back as NULL.
    ``rebalance`` (the default) shuffles rows by ``key`` first: each key's rows reach few
    tasks, so each folder gets few, well-sized files, and adaptive execution splits a key
    holding a large share of the rows over several tasks. Turn it off only for input that
    is already clustered by key and small enough per task.
    """
    if mode not in PARQUET_MODES:
        raise ValueError(f"mode must be one of {PARQUET_MODES}, not {mode!r}")
    out = df.hint("rebalance", key) if rebalance else df
    writer = out.write.option("compression", compression).partitionBy(key)
    if mode == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def sink_csv_header(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files that each start with a header naming the columns."""
    df.write.options(**CSV_WRITE_OPTIONS).option("header", "true").mode(mode).csv(path)


def sink_csv_headerless(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files without a header line."""
    df.write.options(**CSV_WRITE_OPTIONS).option("header", "false").mode(mode).csv(path)


def sink_csv_single_gzip(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as exactly one headerless gzip CSV file.

    One file means one writing task; use it for tables such as dimensions, and
    ``sink_csv_headerless`` for large ones.
    """
    (
        df.coalesce(1)
        .write.options(**CSV_WRITE_OPTIONS)
        .option("header", "false")
        .option("compression", "gzip")
        .mode(mode)
        .csv(path)
    )
