"""Each operator applied to the input tables, returning its result.

These functions take a SparkSession and the folder holding the tables. Readers and
writers make a real round trip through a folder of the shared workspace and return what
they read back, so they show the operator's behaviour on storage, not just in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import case_when_status, lenient_int, prefix_code, text_to_date
from epistar.operators.aggregates import status_totals
from epistar.operators.calendar import generate_calendar
from epistar.operators.keys import assign_surrogate_keys
from epistar.operators.lookups import calendar_keys, join_control_dates, lookup_date_key, lookup_state_key
from epistar.operators.mapping import conform_legacy_reports, map_columns
from epistar.operators.sql import sql_over_frames
from epistar.plans.mart import FACT_KEYS, state_keys
from epistar.plans.sqlparts import CALENDAR_CTE, COUNT_SQL, STATE_KEYS_CTE
from epistar.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CONFIRMED,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    STATE_TEXT_COLUMNS,
    STATE_TEXT_SCHEMA,
)
from epistar.sinks.catalog import ensure_database, ensure_table, sink_catalog_table
from epistar.sinks.files import (
    sink_csv_header,
    sink_csv_headerless,
    sink_csv_single_gzip,
    sink_parquet_partitioned,
)
from epistar.sources.catalog import scan_catalog_table
from epistar.sources.files import scan_csv_gzip, scan_csv_header, scan_parquet_partitioned
from epistar.workspace import read_table, run_folder


def _reports(spark, tables):
    return read_table(spark, tables, "case_reports")


def _states(spark, tables):
    return read_table(spark, tables, "state_tracker").select(*STATE_TEXT_COLUMNS)


# --- column mappings ---------------------------------------------------------------------

STATE_CODE_NAME_LATITUDE = [
    ("state_code", "string", "code", "string"),
    ("state_name", "string", "name", "string"),
    ("latitude", "string", "lat", "double"),
]


def map_columns_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return map_columns(_states(spark, tables), STATE_CODE_NAME_LATITUDE)


def map_cast_decimal_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    mapping = [
        ("state_code", "string", "state_code", "string"),
        ("latitude", "string", "latitude", "decimal(10,3)"),
        ("longitude", "string", "longitude", "decimal(10,3)"),
    ]
    return map_columns(_states(spark, tables), mapping)


def map_cast_narrow_int_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Entry ids of the older export as stored and as 32-bit integers; ids that do not fit become NULL."""
    mapping = [("entry_id", "bigint", "entry_id", "bigint"), ("entry_id", "bigint", "entry_id_int", "int")]
    return map_columns(read_table(spark, tables, "legacy_reports"), mapping)


def map_missing_column_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    mapping = [
        ("state_code", "string", "state_code", "string"),
        ("state_id", "int", "state_id", "int"),
        ("temp", "int", "temp", "int"),
    ]
    return map_columns(_states(spark, tables), mapping, optional=("state_id", "temp"))


def conform_case_reports_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return conform_legacy_reports(read_table(spark, tables, "legacy_reports"))


def project_fact_columns(reports: DataFrame, dates: DataFrame, states: DataFrame) -> DataFrame:
    """entry_id with date and state dimension keys in place of the natural keys."""
    keyed = lookup_state_key(lookup_date_key(reports.select("entry_id", "dateannounced", "statecode", "detecteddistrict"), dates), states)
    return keyed.select(
        "entry_id",
        F.col("date_id").cast("bigint").alias("date_id"),
        F.col("state_id").cast("int").alias("state_id"),
        "detecteddistrict",
    )


def project_fact_columns_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    dates = calendar_keys(spark, CALENDAR_START, CALENDAR_END)
    return project_fact_columns(_reports(spark, tables), dates, state_keys(_states(spark, tables)))


PROJECT_FACT_COLUMNS_SQL = f"""
WITH {CALENDAR_CTE}, {STATE_KEYS_CTE}
SELECT r.entry_id, c.date_id, s.state_id, r.detecteddistrict
FROM case_reports r LEFT JOIN calendar c ON r.dateannounced = c.d
LEFT JOIN state_keys s ON 'IN.' || r.statecode = s.state_code
"""


# --- joins and lookups -------------------------------------------------------------------


def join_control_dates_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    control = read_table(spark, tables, "run_control").select("run_date")
    return join_control_dates(_reports(spark, tables), control).select(*REPORT_COLUMNS, "run_date")


JOIN_CONTROL_DATES_SQL = """
SELECT r.*, c.run_date FROM case_reports r JOIN run_control c ON r.dateannounced = c.run_date
"""


def lookup_date_key_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    dates = calendar_keys(spark, CALENDAR_START, CALENDAR_END)
    return lookup_date_key(_reports(spark, tables).select("entry_id", "dateannounced"), dates).select(
        "entry_id", "dateannounced", F.col("date_id").cast("bigint").alias("date_id")
    )


LOOKUP_DATE_KEY_SQL = f"""
WITH {CALENDAR_CTE}
SELECT r.entry_id, r.dateannounced, c.date_id FROM case_reports r LEFT JOIN calendar c ON r.dateannounced = c.d
"""


def lookup_state_key_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    keys = state_keys(_states(spark, tables))
    return lookup_state_key(_reports(spark, tables).select("entry_id", "statecode"), keys).select(
        "entry_id", "statecode", F.col("state_id").cast("int").alias("state_id")
    )


LOOKUP_STATE_KEY_SQL = f"""
WITH {STATE_KEYS_CTE}
SELECT r.entry_id, r.statecode, s.state_id FROM case_reports r LEFT JOIN state_keys s ON 'IN.' || r.statecode = s.state_code
"""


# --- aggregates and scalar functions -----------------------------------------------------------


def agg_status_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    r = _reports(spark, tables).select(*FACT_KEYS, "currentstatus", lenient_int("numcases").alias("count"))
    return status_totals(r, FACT_KEYS)


AGG_STATUS_TOTALS_SQL = f"""
WITH r AS (SELECT dateannounced, statecode, detecteddistrict, currentstatus, {COUNT_SQL} AS cnt FROM case_reports)
SELECT dateannounced, statecode, detecteddistrict,
  CAST(SUM(CASE WHEN currentstatus = 'Hospitalized' THEN cnt ELSE 0 END) AS BIGINT) AS total_conf_cases,
  CAST(SUM(CASE WHEN currentstatus = 'Deceased' THEN cnt ELSE 0 END) AS BIGINT) AS total_death_cnt,
  CAST(SUM(CASE WHEN currentstatus = 'Recovered' THEN cnt ELSE 0 END) AS BIGINT) AS total_cured_cnt
FROM r GROUP BY dateannounced, statecode, detecteddistrict
"""


def fn_case_when_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    r = _reports(spark, tables)
    value = case_when_status("currentstatus", lenient_int("numcases"), CONFIRMED)
    return r.select("entry_id", value.cast("int").alias("conf_value"))


FN_CASE_WHEN_SQL = f"""
SELECT entry_id, CAST(CASE WHEN currentstatus = 'Hospitalized' THEN {COUNT_SQL} ELSE 0 END AS INTEGER) AS conf_value
FROM case_reports
"""


def fn_lenient_int_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return _reports(spark, tables).select("entry_id", "numcases", lenient_int("numcases").alias("count"))


FN_LENIENT_INT_SQL = f"SELECT entry_id, numcases, {COUNT_SQL} AS count FROM case_reports"


def fn_prefix_code_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return _reports(spark, tables).select("entry_id", "statecode", prefix_code("statecode").alias("state_code"))


FN_PREFIX_CODE_SQL = "SELECT entry_id, statecode, 'IN.' || statecode AS state_code FROM case_reports"


def fn_text_to_date_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    r = _reports(spark, tables)
    change = text_to_date("statuschangedate")
    return r.select(
        "entry_id",
        change.alias("change_date"),
        (change == F.col("dateannounced")).alias("same_day"),
    )


FN_TEXT_TO_DATE_SQL = """
WITH t AS (SELECT entry_id, dateannounced,
  TRY_STRPTIME(trim(statuschangedate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d')::DATE AS change_date
  FROM case_reports)
SELECT entry_id, change_date, change_date = dateannounced AS same_day FROM t
"""


# --- dimensions -------------------------------------------------------------------------------------

CALENDAR_REPORT_START = dt.date(2020, 1, 1)
CALENDAR_REPORT_END = dt.date(2021, 12, 31)


def generate_calendar_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    holidays = read_table(spark, tables, "holidays")
    return generate_calendar(spark, CALENDAR_REPORT_START, CALENDAR_REPORT_END, holidays)


GENERATE_CALENDAR_SQL = """
WITH d AS (SELECT CAST(t.d AS DATE) AS d, CAST(row_number() OVER (ORDER BY t.d) AS BIGINT) AS date_id
           FROM range(DATE '2020-01-01', DATE '2022-01-01', INTERVAL 1 DAY) AS t(d)),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
SELECT date_id, strftime(d, '%Y-%m-%d') AS full_date_time, CAST(year(d) AS BIGINT) AS year,
  strftime(d, '%b') AS month, strftime(d, '%a') AS day, dayofweek(d) IN (0, 6) AS weekend,
  h.holiday_date IS NOT NULL AS holiday
FROM d LEFT JOIN h ON d.d = h.holiday_date
"""


def assign_surrogate_keys_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    existing = read_table(spark, tables, "state_dim_prev")
    return assign_surrogate_keys(existing, _states(spark, tables), "state_code", "state_id")


ASSIGN_SURROGATE_KEYS_SQL = """
WITH e AS (SELECT state_code, CAST(state_id AS INTEGER) AS state_id FROM state_dim_prev),
n AS (SELECT DISTINCT state_code FROM state_tracker
      WHERE state_code IS NOT NULL AND state_code NOT IN (SELECT state_code FROM state_dim_prev))
SELECT state_code, state_id FROM e
UNION ALL
SELECT state_code, CAST((SELECT MAX(state_id) FROM e) + row_number() OVER (ORDER BY state_code) AS INTEGER) FROM n
"""


# --- SQL over frames ------------------------------------------------------------------------------


def sql_over_frames_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    per_code = sql_over_frames(
        spark, "SELECT statecode, COUNT(*) AS n FROM {src} GROUP BY statecode", {"src": _reports(spark, tables)}
    )
    return sql_over_frames(spark, "SELECT statecode, n FROM {src} WHERE n > 1000", {"src": per_code})


SQL_OVER_FRAMES_SQL = """
SELECT statecode, n FROM (SELECT statecode, CAST(COUNT(*) AS BIGINT) AS n FROM case_reports GROUP BY statecode) WHERE n > 1000
"""


# --- readers and writers ----------------------------------------------------------------------------


def _folder(spark, name, tables):
    return run_folder(spark, name, tables)


def scan_catalog_table_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Register the reports as ``raw.case_reports`` and read the table back by name."""
    root = _folder(spark, "catalog", tables)
    ensure_database(spark, "raw", f"{root}/raw")
    ensure_table(spark, "raw.case_reports", f"{root}/raw/case_reports", REPORT_SCHEMA)
    sink_catalog_table(_reports(spark, tables), "raw.case_reports", "overwrite")
    return scan_catalog_table(spark, "raw", "case_reports")


def sink_catalog_table_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the reports, columns in reverse order, to ``staging.reports``; columns match by name."""
    root = _folder(spark, "catalog", tables)
    ensure_database(spark, "staging", f"{root}/staging")
    ensure_table(spark, "staging.reports", f"{root}/staging/reports", REPORT_SCHEMA)
    reordered = _reports(spark, tables).select(*reversed(REPORT_COLUMNS))
    sink_catalog_table(reordered, "staging.reports", "overwrite")
    return spark.table("staging.reports").select(*REPORT_COLUMNS)


def scan_csv_gzip_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'scan_csv_gzip', tables)}/states_csv_gz"
    sink_csv_single_gzip(_states(spark, tables), path)
    return scan_csv_gzip(spark, path, STATE_TEXT_SCHEMA)


def scan_csv_header_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'scan_csv_header', tables)}/states_csv"
    sink_csv_header(_states(spark, tables).repartition(3), path)
    return scan_csv_header(spark, path, STATE_TEXT_SCHEMA)


def sink_csv_header_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'sink_csv_header', tables)}/states_csv"
    sink_csv_header(_states(spark, tables), path)
    return scan_csv_header(spark, path, STATE_TEXT_SCHEMA)


def sink_csv_headerless_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'sink_csv_headerless', tables)}/states_csv"
    sink_csv_headerless(_states(spark, tables), path)
    return scan_csv_gzip(spark, path, STATE_TEXT_SCHEMA)


def sink_csv_single_gzip_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'sink_csv_single_gzip', tables)}/states_csv_gz"
    sink_csv_single_gzip(_states(spark, tables), path)
    return scan_csv_gzip(spark, path, STATE_TEXT_SCHEMA)


def scan_parquet_partitioned_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'scan_parquet_partitioned', tables)}/case_reports"
    sink_parquet_partitioned(_reports(spark, tables), path, "dateannounced", "overwrite")
    return scan_parquet_partitioned(spark, path)


def sink_parquet_partitioned_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    path = f"{_folder(spark, 'sink_parquet_partitioned', tables)}/case_reports"
    sink_parquet_partitioned(_reports(spark, tables), path, "dateannounced", "overwrite")
    return scan_parquet_partitioned(spark, path)
