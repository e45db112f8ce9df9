"""Status totals: case counts summed by status under a grouping.

Both forms are plain ``groupBy().agg()`` with SUMs, so Spark combines partial sums on the
map side before the shuffle and a hot group key never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistar.functions.text import case_when_status, lenient_int
from epistar.schemas import CONFIRMED, DECEASED, FACT_MEASURES, RECOVERED

# Output name -> status for reports that use confirmed/deceased/recovered names.
OUTCOME_MEASURES = {"confirmed": CONFIRMED, "deceased": DECEASED, "recovered": RECOVERED}


def with_count(df: DataFrame, numcases: str = "numcases", name: str = "count") -> DataFrame:
    """Add the lenient integer reading of the count text."""
    return df.withColumn(name, lenient_int(numcases))


def status_totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    status: str = "currentstatus",
    count: str = "count",
    measures: Mapping[str, str] = FACT_MEASURES,
) -> DataFrame:
    """Sum ``count`` per status under ``keys``, with the fact's exact semantics.

    Rows of other statuses (NULL included) add 0 but still form their group; a total is
    NULL only when every row of the group has that status and a NULL count; negative
    counts subtract. NULL keys form groups of their own.
    """
    return df.groupBy(*keys).agg(
        *[F.sum(case_when_status(status, count, wanted)).alias(name) for name, wanted in measures.items()]
    )


def status_sum(status: str, count: str, wanted: str) -> Column:
    """SUM of ``count`` over rows of status ``wanted``; NULL counts ignored, 0 when none contribute."""
    return F.coalesce(F.sum(F.when(F.col(status) == F.lit(wanted), F.col(count))), F.lit(0).cast("bigint"))


def status_sums(
    df: DataFrame,
    keys: Sequence[str | Column],
    status: str = "currentstatus",
    count: str = "count",
    measures: Mapping[str, str] = OUTCOME_MEASURES,
    reports: str | None = None,
) -> DataFrame:
    """Sum ``count`` per status under ``keys``, ignoring NULL counts and giving 0 when nothing
    contributes. ``reports`` names an optional row-count column."""
    aggs = [status_sum(status, count, wanted).alias(name) for name, wanted in measures.items()]
    if reports:
        aggs.append(F.count(F.lit(1)).alias(reports))
    return df.groupBy(*keys).agg(*aggs)
