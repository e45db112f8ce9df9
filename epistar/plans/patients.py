"""The patient dimension, and distinct patients in any period from one stored sketch for each day.

The dimension merges all reports about a patient into one member with the latest known details. A sketch is a summary of fixed size that estimates how many different patients a day had. Sketches
merge without counting anyone twice, so a period is answered from its days' sketches alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import ascii_trim
from epistar.operators.graph import PATIENT_PATTERN
from epistar.operators.keys import number_rows
from epistar.sinks.files import sink_parquet_partitioned
from epistar.workspace import read_table, run_folder

PATIENT_DETAILS = ["agebracket", "gender", "nationality", "statecode", "detecteddistrict", "currentstatus"]

#: Sketches of 2^14 registers have a standard error of 0.8%.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "patients binary, day date"
FIRST_MONTH, LAST_MONTH = dt.date(2020, 1, 1), dt.date(2021, 12, 1)


def patient_dimension(reports: DataFrame) -> DataFrame:
    """One numbered member for each patient number (P and digits, trimmed and upper-cased).

    Every detail is the latest known value for itself: that of the row with the largest entry id among
    those where it isn't NULL, in a tie the greatest value. Numbers follow the patient numbers' binary
    order; they are given in ranges, not in one task.
    """
    named = reports.withColumn("patientnumber", F.upper(ascii_trim("patientnumber"))).where(F.col("patientnumber").rlike(PATIENT_PATTERN))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("entry_id", c))).alias(c) for c in PATIENT_DETAILS]
    members = named.groupBy("patientnumber").agg(
        F.min("dateannounced").alias("first_announced"), F.max("dateannounced").alias("last_announced"), F.count_distinct("entry_id").alias("reports"), *latest
    )
    details = [F.col(f"{c}.{c}").alias(c) for c in PATIENT_DETAILS]
    numbered = number_rows(members, ["patientnumber"], "patient_id")
    return numbered.select("patient_id", "patientnumber", "first_announced", "last_announced", "reports", *details)


def job_load_patient_dim_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load the patient dimension, replacing the last one, and read it back."""
    path = f"{run_folder(spark, 'load_patient_dim', tables)}/mart/patient_dim"
    patient_dimension(read_table(spark, tables, "case_reports")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_daily_patients(reports: DataFrame, path: str) -> None:
    """Store one sketch of the patient numbers for each day in ``reports``.

    Days stored before stay as they are, unless ``reports`` has rows of them; give all reports of a day
    at once.
    """
    known = reports.where("patientnumber IS NOT NULL AND dateannounced IS NOT NULL")
    days = known.groupBy(F.col("dateannounced").alias("day")).agg(F.hll_sketch_agg("patientnumber", SKETCH_SIZE).alias("patients"))
    sink_parquet_partitioned(days, path, "day", "partitions")


def patients_by_period(spark: SparkSession, path: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Estimated distinct patients for every period of whole months from ``first`` to ``last``.

    Days are merged to months first; each month then joins the periods that contain it.
    """
    start, end, month = F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path).where(F.col("day").between(start, F.last_day(end)))
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("patients").alias("patients"))
    part = months.withColumn("first_month", F.explode(F.sequence(start, F.col("month"), month)))
    part = part.withColumn("last_month", F.explode(F.sequence(F.col("month"), end, month)))
    counted = part.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))
    periods = spark.range(1).select(F.explode(F.sequence(start, end, month)).alias("first_month"))
    periods = periods.withColumn("last_month", F.explode(F.sequence(F.col("first_month"), end, month)))
    return periods.join(counted, ["first_month", "last_month"], "left").fillna(0, "patients")


def approx_patients_any_period_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{run_folder(spark, 'patients_any_period', tables)}/mart/daily_patients"
    write_daily_patients(read_table(spark, tables, "case_reports"), path)
    return patients_by_period(spark, path)


_LATEST = ", ".join(f"arg_max({c}, (entry_id, {c})) FILTER ({c} IS NOT NULL) AS {c}" for c in PATIENT_DETAILS)

# Patients numbered in binary order, with the latest known value of each detail.
PATIENT_DIMENSION_SQL = f"""
WITH named AS (SELECT * REPLACE (upper(trim(patientnumber, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS patientnumber) FROM case_reports)
SELECT CAST(row_number() OVER (ORDER BY patientnumber) AS BIGINT) AS patient_id, patientnumber, min(dateannounced) AS first_announced,
  max(dateannounced) AS last_announced, CAST(count(DISTINCT entry_id) AS BIGINT) AS reports, {_LATEST}
FROM named WHERE regexp_full_match(patientnumber, 'P[0-9]+') GROUP BY patientnumber
"""
