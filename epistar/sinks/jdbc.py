"""Warehouse tables loaded over a database connection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def sink_warehouse_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_connections: int | None = None,
) -> None:
    """Load ``df`` into ``table`` over JDBC in ``overwrite`` or ``append`` mode.

    Rows are sent in batches of ``batch_size`` from each task; ``num_connections`` caps the
    number of tasks writing at once so the database is not flooded. Overwrite truncates
    the table where the dialect allows, keeping its definition.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    out = df.coalesce(num_connections) if num_connections else df
    props = {"batchsize": str(batch_size), "truncate": "true", **dict(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
