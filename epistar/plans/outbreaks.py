"""Outbreak periods: runs of days with confirmed cases in one district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.text import lenient_int
from epistar.plans.sqlparts import COUNTED_CTE
from epistar.schemas import CONFIRMED
from epistar.workspace import read_table

DISTRICT = ["statecode", "detecteddistrict"]
#: Case days further apart belong to different periods.
MAX_GAP_DAYS = 14


def outbreak_periods(reports: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """One row for each outbreak period of a district.

    A case day is a day whose confirmed counts add up to more than 0; its neighbours in a period are at
    most ``max_gap`` days away. Reports are summed by day first, so only a district's days are sorted.
    """
    known = reports.where((F.col("currentstatus") == CONFIRMED) & F.col("dateannounced").isNotNull()).dropna(subset=DISTRICT)
    days = known.groupBy(*DISTRICT, F.col("dateannounced").alias("day")).agg(F.sum(lenient_int("numcases")).alias("cases")).where("cases > 0")
    in_order = Window.partitionBy(*DISTRICT).orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > max_gap, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
    return numbered.groupBy(*DISTRICT, "period").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("case_days"), F.sum("cases").alias("confirmed")
    ).drop("period")


def outbreak_periods_by_district_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return outbreak_periods(read_table(spark, tables, "case_reports"))


# Periods of case days at most two weeks apart.
OUTBREAK_PERIODS_SQL = f"""
WITH {COUNTED_CTE},
days AS (SELECT statecode, detecteddistrict, dateannounced AS day, sum(cnt) AS cases FROM counted
         WHERE currentstatus = 'Hospitalized' AND dateannounced IS NOT NULL AND statecode IS NOT NULL AND detecteddistrict IS NOT NULL
         GROUP BY ALL HAVING sum(cnt) > 0),
gaps AS (SELECT *, lag(day) OVER w AS previous FROM days WINDOW w AS (PARTITION BY statecode, detecteddistrict ORDER BY day)),
numbered AS (SELECT *, sum(CASE WHEN day - previous <= 14 THEN 0 ELSE 1 END) OVER (PARTITION BY statecode, detecteddistrict ORDER BY day) AS period FROM gaps)
SELECT statecode, detecteddistrict, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS BIGINT) AS case_days, CAST(sum(cases) AS BIGINT) AS confirmed
FROM numbered GROUP BY statecode, detecteddistrict, period
"""
