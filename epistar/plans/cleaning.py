"""A cleaned copy of the case reports: one spelling for each state code, district and status."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epistar.functions.text import ascii_trim
from epistar.schemas import REPORT_COLUMNS, STATE_CODE_PREFIX, VALID_STATUSES
from epistar.sinks.files import sink_parquet_partitioned
from epistar.sources.files import scan_parquet_partitioned
from epistar.workspace import materialize, read_table, run_folder


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), in which one letter has one spelling."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def _codes(state_list: DataFrame) -> Column:
    """The list's codes as reports write them."""
    return F.regexp_replace(F.upper(ascii_trim("state_code")), f"^{STATE_CODE_PREFIX.replace('.', '[.]')}", "")


def _codes_by_name(reports: DataFrame, state_list: DataFrame) -> DataFrame:
    """(detectedstate, named_code) for each stored state name that exactly one known code has."""

    def name(column: str) -> Column:
        return F.lower(composed(ascii_trim(column)))

    listed = state_list.select(name("state_name").alias("name"), _codes(state_list).alias("code")).where("name IS NOT NULL")
    single = listed.groupBy("name").agg(F.min("code").alias("named_code"), F.max("code").alias("last")).where("named_code = last")
    stored = reports.select("detectedstate").where("detectedstate IS NOT NULL").distinct().withColumn("name", name("detectedstate"))
    return materialize(stored.join(single, "name").select("detectedstate", "named_code"), "state-names")


def _with_clean_codes(reports: DataFrame, state_list: DataFrame) -> DataFrame:
    known = state_list.select(_codes(state_list).alias("known_code")).distinct()
    trimmed = reports.withColumn("statecode", F.upper(ascii_trim("statecode")))
    found = trimmed.join(known, F.col("statecode") == F.col("known_code"), "left").join(_codes_by_name(reports, state_list), "detectedstate", "left")
    return found.withColumn("statecode", F.coalesce("known_code", "named_code", "statecode")).drop("known_code", "named_code")


def _district_spellings(coded: DataFrame) -> DataFrame:
    """(code, stored, district): the spelling that a state's district takes, for each stored one.

    Rows are counted by stored spelling first, so texts are normalized once for each spelling.
    """
    stored = coded.where("detecteddistrict IS NOT NULL").groupBy(F.col("statecode").alias("code"), F.col("detecteddistrict").alias("stored"))
    stored = stored.agg(F.count(F.lit(1)).alias("n")).withColumn("district", composed(ascii_trim("stored")))
    names = stored.groupBy("code", F.lower("district").alias("name"), "district").agg(F.sum("n").alias("n"))
    chosen = names.groupBy("code", "name").agg(F.min(F.struct(-F.col("n"), "district")).alias("first"))
    chosen = chosen.select(F.col("code").alias("chosen_code"), "name", F.col("first.district").alias("chosen"))
    same = F.col("code").eqNullSafe(F.col("chosen_code")) & (F.lower("district") == F.col("name"))
    return materialize(stored.join(chosen, same).select("code", "stored", F.col("chosen").alias("district")), "districts")


def clean_case_reports(reports: DataFrame, state_list: DataFrame) -> DataFrame:
    """The reports, each once, with clean state codes, districts and statuses; other columns stay.

    - A state code is trimmed and upper-cased. If the state list lacks it, or it is NULL, it becomes
      the code of the state named in ``detectedstate``, if exactly one code has that name.
    - A district is trimmed and composed (NFC). Of spellings that differ only in case within a state
      code, all rows take the most frequent one, in a tie the first in binary order.
    - A status equal to a valid one but for case and outer blanks becomes that one.

    Cleaning the result again changes nothing. The tables of names are written first: their size is
    known then, so Spark broadcasts small ones instead of shuffling whole reports for each join.
    """
    coded = _with_clean_codes(reports.select(*REPORT_COLUMNS), state_list)
    same = F.col("statecode").eqNullSafe(F.col("code")) & (F.col("detecteddistrict") == F.col("stored"))
    status = F.lower(ascii_trim("currentstatus"))
    statuses = F.coalesce(*(F.when(status == valid.lower(), valid) for valid in VALID_STATUSES), "currentstatus")
    named = coded.join(_district_spellings(coded), same, "left").withColumn("detecteddistrict", F.col("district"))
    return named.withColumn("currentstatus", statuses).select(*REPORT_COLUMNS)


def job_clean_case_reports_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cleaned copy beside the raw reports and read it back."""
    path = f"{run_folder(spark, 'clean_case_reports', tables)}/staging/clean_case_reports"
    cleaned = clean_case_reports(read_table(spark, tables, "case_reports"), read_table(spark, tables, "state_tracker"))
    sink_parquet_partitioned(cleaned, path, "dateannounced", "overwrite")
    return scan_parquet_partitioned(spark, path)


_TRIMMED = "trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

# The cleaned reports.
CLEAN_CASE_REPORTS_SQL = f"""
WITH listed AS (SELECT regexp_replace(upper({_TRIMMED.format("state_code")}), '^IN[.]', '') AS code,
                  lower(nfc_normalize({_TRIMMED.format("state_name")})) AS name FROM state_tracker),
by_name AS (SELECT name, min(code) AS code FROM listed GROUP BY name HAVING count(DISTINCT code) = 1),
coded AS (SELECT r.* EXCLUDE (statecode), {_TRIMMED.format("detecteddistrict")} AS trimmed,
            CASE WHEN upper({_TRIMMED.format("statecode")}) IN (SELECT code FROM listed) THEN upper({_TRIMMED.format("statecode")})
            ELSE coalesce(b.code, upper({_TRIMMED.format("statecode")})) END AS statecode
          FROM case_reports r LEFT JOIN by_name b ON lower(nfc_normalize({_TRIMMED.format("detectedstate")})) = b.name),
spelled AS (SELECT statecode, nfc_normalize(trimmed) AS district, count(*) AS n FROM coded GROUP BY ALL),
chosen AS (SELECT *, row_number() OVER (PARTITION BY statecode, lower(district) ORDER BY n DESC, district) AS place FROM spelled)
SELECT entry_id, statepatientnumber, dateannounced, agebracket, gender, detectedcity, c.district AS detecteddistrict, detectedstate,
  r.statecode, numcases,
  CASE lower({_TRIMMED.format("currentstatus")}) WHEN 'hospitalized' THEN 'Hospitalized' WHEN 'deceased' THEN 'Deceased'
    WHEN 'recovered' THEN 'Recovered' WHEN 'migrated_other' THEN 'Migrated_Other' ELSE currentstatus END AS currentstatus,
  contractedfromwhichpatient, notes, source_1, source_2, source_3, nationality, typeoftransmission, statuschangedate, patientnumber
FROM coded r LEFT JOIN chosen c ON c.place = 1 AND r.statecode IS NOT DISTINCT FROM c.statecode
  AND lower(nfc_normalize(r.trimmed)) = lower(c.district)
"""
