"""The mart's jobs run over the input tables, each returning what it wrote, read back.

Each function builds its zones in a folder of the shared workspace that is stable for
the input folder, so running it again replaces the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epistar.operators.lookups import select_control_dates
from epistar.plans.jobs import (
    Zones,
    build_mart,
    extract_cases_full,
    extract_cases_incremental,
    extract_legacy_reports,
    extract_states,
    load_case_fact,
    load_date_dim,
    load_state_dim,
    stage_calendar,
    stage_states,
    write_raw_calendar,
    write_staged_fact,
)
from epistar.plans.mart import stage_case_fact_from_sources
from epistar.schemas import STAGED_CALENDAR_SCHEMA, STATE_TEXT_SCHEMA
from epistar.sources.files import scan_csv_gzip, scan_csv_header, scan_parquet_partitioned
from epistar.workspace import read_table, run_folder


def _zones(spark: SparkSession, job: str, tables: str) -> Zones:
    return Zones(run_folder(spark, job, tables))


def job_extract_cases_full_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "extract_cases_full", tables)
    extract_cases_full(read_table(spark, tables, "case_reports"), zones)
    return scan_parquet_partitioned(spark, zones.raw_cases)


def job_extract_cases_incremental_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "extract_cases_incremental", tables)
    control = read_table(spark, tables, "run_control")
    extract_cases_incremental(read_table(spark, tables, "case_reports"), control, zones)
    return select_control_dates(scan_parquet_partitioned(spark, zones.raw_cases), control)


def job_extract_legacy_reports_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "extract_legacy_reports", tables)
    extract_legacy_reports(read_table(spark, tables, "legacy_reports"), zones)
    return scan_parquet_partitioned(spark, zones.raw_legacy)


def job_extract_states_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "extract_states", tables)
    extract_states(read_table(spark, tables, "state_tracker"), zones)
    return scan_csv_gzip(spark, zones.raw_states, STATE_TEXT_SCHEMA)


def job_stage_states_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "stage_states", tables)
    extract_states(read_table(spark, tables, "state_tracker"), zones)
    stage_states(spark, zones)
    return scan_csv_header(spark, zones.staging_states, STATE_TEXT_SCHEMA)


def job_load_state_dim_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "load_state_dim", tables)
    extract_states(read_table(spark, tables, "state_tracker"), zones)
    stage_states(spark, zones)
    load_state_dim(spark, zones)
    return spark.read.parquet(zones.mart_states)


def job_stage_dates_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The staged calendar with the listed holidays, read back from its file."""
    zones = _zones(spark, "stage_dates", tables)
    write_raw_calendar(spark, zones, holidays=read_table(spark, tables, "holidays"))
    stage_calendar(spark, zones)
    return scan_csv_header(spark, zones.staging_calendar, STAGED_CALENDAR_SCHEMA)


def job_load_date_dim_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The date dimension loaded from the staged calendar."""
    zones = _zones(spark, "load_date_dim", tables)
    write_raw_calendar(spark, zones, holidays=read_table(spark, tables, "holidays"))
    stage_calendar(spark, zones)
    load_date_dim(spark, zones)
    return spark.read.parquet(zones.mart_dates)


def job_stage_case_fact_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The staged fact from the reports and the state list, written and read back."""
    zones = _zones(spark, "stage_case_fact", tables)
    staged = stage_case_fact_from_sources(
        spark, read_table(spark, tables, "case_reports"), read_table(spark, tables, "state_tracker")
    )
    write_staged_fact(staged, zones)
    return spark.read.parquet(zones.staging_fact)


def job_load_case_fact_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "load_case_fact", tables)
    staged = stage_case_fact_from_sources(
        spark, read_table(spark, tables, "case_reports"), read_table(spark, tables, "state_tracker")
    )
    write_staged_fact(staged, zones)
    load_case_fact(spark, zones)
    return spark.read.parquet(zones.mart_fact)


def job_build_mart_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    zones = _zones(spark, "build_mart", tables)
    build_mart(spark, read_table(spark, tables, "case_reports"), read_table(spark, tables, "state_tracker"), zones)
    return spark.read.parquet(zones.mart_fact)

