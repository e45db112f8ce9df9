"""The mart's jobs: extract, stage and load, each reading and writing zone folders.

Zones live under one shared root (see ``epistar.workspace``):

- ``raw``: case reports as gzip Parquet partitioned by announcement date, the dates that an
  extract copied last, the state extract as one headerless gzip CSV, the calendar as
  headerless CSV
- ``staging``: the state list and the calendar as CSV with a header, the staged fact
- ``mart``: the state dimension and the rows it rejected, the date dimension and the case fact

Every job overwrites its own output, so a rerun gives identical tables; the incremental
extract replaces only the partitions of its dates. ``build_mart`` runs the jobs in order
and stops at the first one that fails.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.operators.calendar import date_keys, generate_calendar
from epistar.operators.lookups import select_control_dates
from epistar.operators.mapping import conform_legacy_reports, map_columns
from epistar.plans.mart import choose_state_members, mart_fact, stage_case_fact, state_dimension
from epistar.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CALENDAR_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    STAGED_CALENDAR_SCHEMA,
    STATE_TEXT_COLUMNS,
    STATE_TEXT_SCHEMA,
)
from epistar.sinks.files import (
    sink_csv_header,
    sink_csv_headerless,
    sink_csv_single_gzip,
    sink_parquet_partitioned,
)
from epistar.sources.files import scan_csv_gzip, scan_csv_header, scan_csv_headerless, scan_parquet_partitioned
from epistar.workspace import materialize


@dataclass(frozen=True)
class Zones:
    """Folder layout of the raw, staging and mart zones under ``root``."""

    root: str

    def path(self, zone: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{name}"

    @property
    def raw_cases(self) -> str:
        return self.path("raw", "case_reports")

    @property
    def raw_legacy(self) -> str:
        return self.path("raw", "legacy_reports")

    @property
    def raw_states(self) -> str:
        return self.path("raw", "state_extract")

    @property
    def raw_calendar(self) -> str:
        return self.path("raw", "calendar")

    @property
    def run_control(self) -> str:
        return self.path("raw", "run_control")

    @property
    def staging_states(self) -> str:
        return self.path("staging", "states")

    @property
    def staging_calendar(self) -> str:
        return self.path("staging", "calendar")

    @property
    def staging_fact(self) -> str:
        return self.path("staging", "case_fact")

    @property
    def mart_states(self) -> str:
        return self.path("mart", "state_dim")

    @property
    def rejected_states(self) -> str:
        return self.path("mart", "state_dim_rejected")

    @property
    def mart_dates(self) -> str:
        return self.path("mart", "date_dim")

    @property
    def mart_fact(self) -> str:
        return self.path("mart", "case_fact")


def extract_cases_full(reports: DataFrame, zones: Zones) -> None:
    """Copy every report, unchanged, to the raw zone (replacing the previous full extract)."""
    sink_parquet_partitioned(reports.select(*REPORT_COLUMNS), zones.raw_cases, "dateannounced", "overwrite")


def extract_cases_incremental(reports: DataFrame, control: DataFrame, zones: Zones) -> None:
    """Copy the reports of the control dates, replacing only those dates' partitions.

    Control columns are not added and a date listed twice does not repeat rows. A control
    date that no longer has reports loses those it had in the raw zone.
    """
    selected = select_control_dates(reports.select(*REPORT_COLUMNS), control)
    sink_parquet_partitioned(selected, zones.raw_cases, "dateannounced", "partitions")
    current = selected.select(F.col("dateannounced").alias("run_date")).distinct()
    gone = control.select("run_date").distinct().join(current, "run_date", "left_anti")
    stale = select_control_dates(scan_parquet_partitioned(reports.sparkSession, zones.raw_cases), gone)
    _empty_dates(stale.select("dateannounced").distinct(), zones)


def _empty_dates(dates: DataFrame, zones: Zones) -> None:
    """Replace the raw reports of the given dates (one column) by none. There are at most as many as days."""
    empty = dates.sparkSession.createDataFrame([], REPORT_SCHEMA).drop("dateannounced")
    for (day,) in dates.collect():
        empty.write.mode("overwrite").parquet(f"{zones.raw_cases}/dateannounced={day or '__HIVE_DEFAULT_PARTITION__'}")


def changed_dates(reports: DataFrame, copied: DataFrame) -> DataFrame:
    """Dates whose reports differ from their copy, with the number of rows on both sides.

    Each row has two 64-bit digests, and a date the sums of its rows' digests, which do not depend
    on their order: the copy's are subtracted, so equal rows leave nothing. Rows are summed where
    they are read, and only one line for each date and task is shuffled.
    """
    values = [c for c in REPORT_COLUMNS if c != "dateannounced"]
    # Hashes skip NULLs, so where they stand is hashed as well.
    row = [*values, *(F.col(c).isNull() for c in values)]

    def side(df: DataFrame, sign: int) -> DataFrame:
        digests = [(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)") * sign).alias(f"digest{seed}") for seed in (1, 2)]
        return df.select(F.col("dateannounced").alias("run_date"), F.lit(sign).alias("side"), *digests)

    compared = side(reports, 1).unionByName(side(copied, -1)).groupBy("run_date").agg(
        F.count_if(F.col("side") == 1).alias("source_reports"),
        F.count_if(F.col("side") == -1).alias("raw_reports"),
        *(F.sum(f"digest{seed}").alias(f"digest{seed}") for seed in (1, 2)),
    )
    return compared.where("source_reports <> raw_reports OR digest1 <> 0 OR digest2 <> 0").drop("digest1", "digest2")


def refresh_raw_zone(reports: DataFrame, zones: Zones) -> DataFrame:
    """Copy the reports of all dates that changed since the last extract, and return these dates.

    The dates become the new run-control table. Their partitions are replaced, and those of dates that
    the source no longer has are emptied; all others stay untouched. Reports without a date are kept
    equal too, but not listed. Afterwards source and zone hold the same rows.
    """
    spark = reports.sparkSession
    changed = materialize(changed_dates(reports, scan_parquet_partitioned(spark, zones.raw_cases)), "changed-dates")
    dates = changed.where("run_date IS NOT NULL")
    dates.select("run_date").coalesce(1).write.mode("overwrite").parquet(zones.run_control)
    listed = changed.where("source_reports > 0").select("run_date")
    fresh = reports.select(*REPORT_COLUMNS).join(listed, F.col("dateannounced").eqNullSafe(F.col("run_date")), "left_semi")
    sink_parquet_partitioned(fresh, zones.raw_cases, "dateannounced", "partitions")
    _empty_dates(changed.where("source_reports = 0").select("run_date"), zones)
    return dates


def extract_legacy_reports(legacy: DataFrame, zones: Zones) -> None:
    """Conform the legacy export to the job layout and write it to the raw zone by date."""
    sink_parquet_partitioned(conform_legacy_reports(legacy), zones.raw_legacy, "dateannounced", "overwrite")


def extract_states(state_list: DataFrame, zones: Zones) -> None:
    """Copy the six state columns as text into one headerless gzip CSV file."""
    text = state_list.select(*[F.col(c).cast("string").alias(c) for c in STATE_TEXT_COLUMNS])
    sink_csv_single_gzip(text, zones.raw_states)


def stage_states(spark: SparkSession, zones: Zones) -> None:
    """Rewrite the raw state extract as CSV with a header, values unchanged."""
    sink_csv_header(scan_csv_gzip(spark, zones.raw_states, STATE_TEXT_SCHEMA), zones.staging_states)


def load_state_dim(spark: SparkSession, zones: Zones) -> None:
    """Load the state dimension from the staged states.

    Where different rows share a code, one becomes the member; the others are written to the
    table of rejected rows, and the load goes on.
    """
    members, rejected = choose_state_members(scan_csv_header(spark, zones.staging_states, STATE_TEXT_SCHEMA))
    rejected.write.mode("overwrite").parquet(zones.rejected_states)
    state_dimension(members).write.mode("overwrite").parquet(zones.mart_states)


# Source column and type, staged column and type.
STAGED_CALENDAR_MAPPING = [
    ("date_id", "bigint", "date_id", "int"),
    ("full_date_time", "string", "full_date", "string"),
    ("year", "bigint", "year", "int"),
    ("month", "string", "month", "string"),
    ("day", "string", "day", "string"),
    ("weekend", "boolean", "weekend", "boolean"),
    ("holiday", "boolean", "holiday", "boolean"),
]


def write_raw_calendar(
    spark: SparkSession,
    zones: Zones,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    holidays: DataFrame | None = None,
) -> None:
    """Generate the calendar into the raw zone, as a CSV file without a header."""
    sink_csv_headerless(generate_calendar(spark, start, end, holidays).coalesce(1), zones.raw_calendar)


def stage_calendar(spark: SparkSession, zones: Zones) -> None:
    """Name and type the columns of the raw calendar, taken by position, and stage it with a header."""
    raw = scan_csv_headerless(spark, zones.raw_calendar, CALENDAR_SCHEMA)
    sink_csv_header(map_columns(raw, STAGED_CALENDAR_MAPPING).coalesce(1), zones.staging_calendar)


def load_date_dim(spark: SparkSession, zones: Zones) -> None:
    """Load the date dimension from the staged calendar, checking its header.

    The calendar is read to the end before the dimension is replaced, so a bad file leaves the
    dimension as it was.
    """
    staged = scan_csv_header(spark, zones.staging_calendar, STAGED_CALENDAR_SCHEMA)
    dim = staged.select(
        F.col("date_id").cast("bigint").alias("date_id"),
        F.col("full_date").alias("full_date_time"),
        F.col("year").cast("bigint").alias("year"),
        "month",
        "day",
        "weekend",
        "holiday",
    )
    dim = materialize(dim.select(*[f.name for f in CALENDAR_SCHEMA.fields]), "dates")
    dim.write.mode("overwrite").parquet(zones.mart_dates)


def stage_fact_from_zones(spark: SparkSession, zones: Zones) -> None:
    """Build the staged fact from the raw extract and the two mart dimensions."""
    reports = scan_parquet_partitioned(spark, zones.raw_cases)
    dates = date_keys(spark.read.parquet(zones.mart_dates))
    states = spark.read.parquet(zones.mart_states).select("state_code", "state_id")
    write_staged_fact(stage_case_fact(reports, dates, states), zones)


def write_staged_fact(staged: DataFrame, zones: Zones) -> None:
    """Write the staged fact, replacing the previous one."""
    staged.write.mode("overwrite").parquet(zones.staging_fact)


def load_case_fact(spark: SparkSession, zones: Zones) -> None:
    """Load the staged fact into the mart fact, replacing its contents."""
    mart_fact(spark.read.parquet(zones.staging_fact)).write.mode("overwrite").parquet(zones.mart_fact)


def build_mart(
    spark: SparkSession,
    reports: DataFrame,
    state_list: DataFrame,
    zones: Zones,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    holidays: DataFrame | None = None,
) -> None:
    """Build the whole star schema: state and date dimensions, full extract, staged fact,
    mart fact. An exception in any job stops the build before the next one starts."""
    extract_states(state_list, zones)
    stage_states(spark, zones)
    load_state_dim(spark, zones)
    write_raw_calendar(spark, zones, start, end, holidays)
    stage_calendar(spark, zones)
    load_date_dim(spark, zones)
    extract_cases_full(reports, zones)
    stage_fact_from_zones(spark, zones)
    load_case_fact(spark, zones)
