"""A copy of the case reports for publication, in which month, place, age and gender single nobody out."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.workspace import materialize, read_table, run_folder

#: What could single a person out. From the last column on, small groups lose one after the other.
GROUP = ["month", "statecode", "detecteddistrict", "agebracket", "gender"]
HIDDEN_IN_ORDER = ["agebracket", "gender", "detecteddistrict", "statecode"]
PUBLISHED_COLUMNS = [*GROUP, "currentstatus", "numcases"]
SMALLEST_GROUP = 5


def _same(left: str, right: str):
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in GROUP))


def published_reports(reports: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """One row for each report that can be published, with values hidden where groups are small.

    Reports that agree in month, place, age and gender form a group, small if it has fewer than
    ``smallest`` different entry ids. Small groups lose their age; then groups are formed anew, and small
    ones lose gender, then district, then state. Reports in groups that are small even then are left out.
    All of a group's rows change alike, so only groups are worked on, each with its first ``smallest``
    entry ids: more are not needed to tell that it, or a group it becomes part of, is large enough.
    """
    dated = reports.withColumn("month", F.trunc("dateannounced", "month"))
    place = F.dense_rank().over(Window.partitionBy(*GROUP).orderBy("entry_id"))
    first = dated.select(*GROUP, "entry_id", place.alias("place")).where(F.col("place") <= smallest)
    entries = first.select(F.struct(*GROUP).alias("stored"), *GROUP, "entry_id").distinct()
    for hidden in [*HIDDEN_IN_ORDER, None]:
        entries = materialize(entries, "groups")
        sizes = entries.groupBy(*GROUP).agg((F.count_distinct("entry_id") < smallest).alias("small"))
        sized = entries.alias("e").join(sizes.alias("s"), _same("e", "s")).select("e.*", "small")
        if hidden:
            entries = sized.withColumn(hidden, F.when(~F.col("small"), F.col(hidden))).drop("small")
    groups = sized.where("NOT small").select("stored.*", F.struct(*GROUP).alias("shown")).distinct()
    found = dated.alias("r").join(groups.alias("g"), _same("r", "g"))
    return found.select("shown.*", "r.currentstatus", "r.numcases").select(*PUBLISHED_COLUMNS)


def publish_reports(reports: DataFrame, path: str) -> int:
    """Write the published copy, replacing the last one, and return how many reports were left out."""
    published_reports(reports).write.mode("overwrite").parquet(path)
    return reports.count() - reports.sparkSession.read.parquet(path).count()


def job_publish_reports_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'publish_reports', tables)}/published/case_reports"
    left_out = publish_reports(read_table(spark, tables, "case_reports"), path)
    logging.getLogger(__name__).info("%d reports were left out of %s", left_out, path)
    return spark.read.parquet(path)


def _hidden(column: str, source: str) -> str:
    groups = ", ".join(GROUP)
    sizes = f"SELECT {groups}, count(DISTINCT entry_id) AS n FROM {source} GROUP BY ALL"
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in GROUP)
    return f"SELECT a.* REPLACE (CASE WHEN b.n >= {SMALLEST_GROUP} THEN a.{column} END AS {column}), b.n FROM (SELECT * EXCLUDE (n) FROM {source}) a JOIN ({sizes}) b ON {same}"


# Groups lose age, gender, district and state in turn while they have fewer than five entry ids.
PUBLISHED_REPORTS_SQL = f"""
WITH s0 AS (SELECT *, CAST(date_trunc('month', dateannounced) AS DATE) AS month, 0 AS n FROM case_reports),
{", ".join(f"s{i} AS ({_hidden(column, f's{i - 1}')})" for i, column in enumerate(HIDDEN_IN_ORDER, 1))},
s5 AS ({_hidden("month", "s4")})
SELECT {", ".join(PUBLISHED_COLUMNS)} FROM s5 WHERE n >= {SMALLEST_GROUP}
"""
