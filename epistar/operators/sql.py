"""SQL over data frames bound to aliases, with no view left in the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(
    spark: SparkSession, query: str, frames: Mapping[str, DataFrame], args: Mapping | None = None
) -> DataFrame:
    """Run ``query`` with each ``{alias}`` bound to ``frames[alias]``.

    Spark binds the frames for the duration of the call only, so nothing stays visible in
    the catalog and a later call may bind a different frame to the same alias. ``args``
    supplies named parameters (``:name``).
    """
    return spark.sql(query, args, **dict(frames))
