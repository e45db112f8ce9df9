"""Upserts and merges: the state dimension, the staged fact for run dates, report sources.

Tables that a job both reads and replaces are written to a fresh version folder first and
the catalog entry is then pointed at it, so readers see either the old or the new table,
never a half-written one, and a failed run leaves the old version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import lenient_decimal
from epistar.operators.keys import assign_surrogate_keys, require_unique
from epistar.operators.lookups import calendar_keys, lookup_date_key
from epistar.operators.mapping import conform_legacy_reports
from epistar.plans.mart import stage_case_fact, state_keys
from epistar.schemas import CALENDAR_END, CALENDAR_START, REPORT_COLUMNS, STATE_DIM_SCHEMA, STATE_TEXT_COLUMNS
from epistar.sinks.catalog import ensure_database
from epistar.sinks.files import sink_parquet_partitioned
from epistar.workspace import read_table, run_folder

STATE_DIM_COLUMNS = ["state_id", "state_name", "state_code", "capital", "latitude", "longitude", "population"]
# Merged reports of one date are dealt to at most so many tasks, by ranges of entry ids.
PARTS_PER_DATE = 16
IDS_PER_PART = 250_000


def replace_table_atomically(spark: SparkSession, df: DataFrame, table: str, folder: str) -> str:
    """Write ``df`` to a new version under ``folder`` and point catalog ``table`` at it.

    Returns the new version's path. Earlier versions stay on storage for readers that
    still use them. A table keeps its columns and types; others are refused.
    """
    if spark.catalog.tableExists(table):
        old, new = ([(f.name, f.dataType) for f in x.schema] for x in (spark.table(table), df))
        if old != new:
            raise ValueError(f"{table} has {old}, not {new}")
    version = f"{folder.rstrip('/')}/v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    return version


def merge_state_dim(existing: DataFrame, state_list: DataFrame) -> DataFrame:
    """Upsert the state list into the state dimension.

    Members match on state_code exactly. A matched member keeps its state_id and takes the
    list's values; new codes get keys after the highest existing key in binary code order;
    members the list no longer has stay unchanged. Exact repeated list rows count once and
    two different rows with one code raise ``DuplicateKeyError``.
    """
    listed = require_unique(state_list.select(*STATE_TEXT_COLUMNS), "state_code", "state rows").select(
        "state_name",
        "state_code",
        "capital",
        lenient_decimal("latitude").alias("latitude"),
        lenient_decimal("longitude").alias("longitude"),
        "population",
    )
    keys = assign_surrogate_keys(existing, listed, "state_code", "state_id")
    current = listed.join(keys, "state_code", "inner")
    kept = existing.join(listed.select("state_code"), "state_code", "left_anti")
    typed_kept = kept.select(
        F.col("state_id").cast("int").alias("state_id"),
        "state_name",
        "state_code",
        "capital",
        F.col("latitude").cast("decimal(10,3)").alias("latitude"),
        F.col("longitude").cast("decimal(10,3)").alias("longitude"),
        F.col("population").cast("string").alias("population"),
    )
    return current.select(*STATE_DIM_COLUMNS).unionByName(typed_kept)


def merge_state_dim_table(spark: SparkSession, state_list: DataFrame, table: str, folder: str) -> None:
    """Merge ``state_list`` into catalog table ``table``, replacing it atomically.

    The merge is materialized in a new version before the table is re-pointed, since it
    reads the table it replaces.
    """
    merged = merge_state_dim(spark.table(table), state_list)
    replace_table_atomically(spark, merged, table, folder)


def merge_state_dim_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load the earlier dimension into the mart catalog, merge the state list, read it back."""
    root = run_folder(spark, "merge_state_dim", tables)
    ensure_database(spark, "mart", f"{root}/mart")
    table = f"mart.state_dim_{root.rsplit('_', 1)[-1]}"
    earlier = read_table(spark, tables, "state_dim_prev")
    earlier = earlier.select(*[F.col(f.name).cast(f.dataType) for f in STATE_DIM_SCHEMA])
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table of an earlier run; its files stay
    replace_table_atomically(spark, earlier, table, f"{root}/state_dim")
    merge_state_dim_table(spark, read_table(spark, tables, "state_tracker"), table, f"{root}/state_dim")
    return spark.table(table)


def upsert_fact_for_dates(
    existing: DataFrame,
    reports: DataFrame,
    control: DataFrame,
    dates: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """The staged fact with the rows of the control dates recomputed from ``reports``.

    Facts are replaced by date_id. Dates outside the calendar have none and cannot be told apart, so
    if a non-NULL run_date lies outside, all facts without a date_id are replaced, from all such
    reports. All other rows stay. ``dates`` holds (calendar_date, date_id) and ``states``
    (state_code, state_id).
    """
    run_days = control.select(F.col("run_date").alias("calendar_date")).where("calendar_date IS NOT NULL")
    run_ids = F.broadcast(run_days.join(dates, "calendar_date", "left").select(F.col("date_id").alias("run_id")).distinct())
    due = F.col("date_id").eqNullSafe(F.col("run_id"))
    fresh = lookup_date_key(reports, dates).join(run_ids, due, "left_semi").drop("date_id")
    return existing.join(run_ids, due, "left_anti").unionByName(stage_case_fact(fresh, dates, states))


def upsert_fact_table(
    spark: SparkSession,
    reports: DataFrame,
    control: DataFrame,
    state_list: DataFrame,
    table: str,
    folder: str,
) -> None:
    """Recompute catalog table ``table`` (a staged fact) for the control dates, atomically."""
    dates = calendar_keys(spark, CALENDAR_START, CALENDAR_END)
    merged = upsert_fact_for_dates(spark.table(table), reports, control, dates, state_keys(state_list))
    replace_table_atomically(spark, merged, table, folder)


def merge_report_sources(reports: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each distinct current report once, plus distinct conformed legacy rows of unknown ids.

    Rows compare on all twenty columns, NULL equal to NULL; differing versions of one entry
    id all stay. A legacy row is added only when its entry id occurs nowhere in ``reports``.
    Whole reports are shuffled once, by date, which serves both the comparison and writing by date.
    """
    part = F.pmod(F.floor(F.col("entry_id") / IDS_PER_PART), F.lit(PARTS_PER_DATE))
    dealt = reports.select(*REPORT_COLUMNS, part.alias("__part")).repartition("dateannounced", "__part")
    current = dealt.distinct().drop("__part")
    conformed = conform_legacy_reports(legacy).distinct()
    extra = conformed.join(reports.select("entry_id"), "entry_id", "left_anti")
    return current.unionByName(extra.select(*REPORT_COLUMNS).hint("rebalance", "dateannounced"))


def merge_report_sources_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the merged report table to the raw zone (replacing the last merge) and read it back."""
    path = f"{run_folder(spark, 'merge_report_sources', tables)}/raw/merged_reports"
    merged = merge_report_sources(read_table(spark, tables, "case_reports"), read_table(spark, tables, "legacy_reports"))
    sink_parquet_partitioned(merged, path, "dateannounced", "overwrite", rebalance=False)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def diff_report_sources(reports: DataFrame, legacy: DataFrame) -> DataFrame:
    """Entry ids present in both sources whose sets of distinct rows differ.

    ``columns`` names, in ascending order, the columns whose values differ when each side
    holds exactly one version of the id; otherwise it is NULL.
    """
    cols = REPORT_COLUMNS
    known = reports.join(legacy.select("entry_id").distinct(), "entry_id", "left_semi")
    current = known.select(*cols).distinct().withColumn("__side", F.lit(1))
    older = conform_legacy_reports(legacy).distinct().withColumn("__side", F.lit(2))
    rows = current.unionByName(older).groupBy(*cols).agg(
        F.max(F.col("__side") == 1).alias("in_current"), F.max(F.col("__side") == 2).alias("in_legacy")
    )
    fields = [c for c in cols if c != "entry_id"]
    row = F.struct(*[F.col(c) for c in fields])
    per_id = rows.groupBy("entry_id").agg(
        F.count(F.when(F.col("in_current"), 1)).alias("current_versions"),
        F.count(F.when(F.col("in_legacy"), 1)).alias("legacy_versions"),
        F.count(F.when(~(F.col("in_current") & F.col("in_legacy")), 1)).alias("one_sided"),
        F.max(F.when(F.col("in_current"), row)).alias("cur"),
        F.max(F.when(F.col("in_legacy"), row)).alias("old"),
    )
    differing = per_id.where(
        (F.col("current_versions") > 0) & (F.col("legacy_versions") > 0) & (F.col("one_sided") > 0)
    )
    names = F.array_compact(
        F.array(*[F.when(~F.col("cur")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in sorted(fields)])
    )
    single = (F.col("current_versions") == 1) & (F.col("legacy_versions") == 1)
    return differing.select(
        "entry_id", "current_versions", "legacy_versions", F.when(single, names).alias("columns")
    )


def diff_report_sources_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return diff_report_sources(read_table(spark, tables, "case_reports"), read_table(spark, tables, "legacy_reports"))
