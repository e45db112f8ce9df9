"""Readers, writers and jobs: round trips, file layout, modes and the laws the jobs promise."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from epistar.operators.sql import sql_over_frames
from epistar.plans.jobs import (
    Zones,
    build_mart,
    extract_cases_full,
    extract_cases_incremental,
    extract_states,
    load_date_dim,
    load_state_dim,
    refresh_raw_zone,
    stage_calendar,
    stage_states,
    write_raw_calendar,
)
from epistar.plans.merge import merge_report_sources, merge_state_dim, merge_state_dim_from_tables
from epistar.schemas import REPORT_COLUMNS, STAGED_CALENDAR_SCHEMA, STATE_DIM_SCHEMA, STATE_TEXT_COLUMNS, STATE_TEXT_SCHEMA
from epistar.sinks.catalog import ensure_database, sink_catalog_table
from epistar.sinks.files import sink_csv_header, sink_csv_headerless, sink_csv_single_gzip, sink_parquet_partitioned
from epistar.sources.catalog import scan_catalog_table
from epistar.sources.files import scan_csv_gzip, scan_csv_header, scan_csv_headerless, scan_parquet_partitioned
from epistar.workspace import read_table

# Made-up state rows with awkward text: NULL versus empty, outer blanks, quotes, commas,
# line breaks, non-ASCII letters and a repeated row.
AWKWARD = [
    ("Alpha", "IN.AA", "Cap, One", "12.5", "", None),
    ("Be\"ta", "IN.BB ", " padded ", None, "N/A", "1,000"),
    ("Ga\nmma", "IN.CC", "Mālaami", "1", "2", "3"),
    ("Ga\nmma", "IN.CC", "Mālaami", "1", "2", "3"),
    ("\\N", "IN.DD", "a\rb", "c\r\nd", "\r", "\n"),
    ("NULL", "IN.EE", "\"\"", "\\", ",", " "),
]


def _awkward(spark):
    return spark.createDataFrame(AWKWARD, STATE_TEXT_SCHEMA)


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_csv_round_trips_are_lossless(spark, scratch_dir):
    df = _awkward(spark)
    sink_csv_header(df.repartition(2), f"{scratch_dir}/h")
    assert _bag(scan_csv_header(spark, f"{scratch_dir}/h", STATE_TEXT_SCHEMA).collect()) == _bag(AWKWARD)
    for f in glob.glob(f"{scratch_dir}/h/part-*"):
        assert open(f).readline().rstrip("\n") == ",".join(STATE_TEXT_COLUMNS)
    sink_csv_headerless(df, f"{scratch_dir}/n")
    back = scan_csv_gzip(spark, f"{scratch_dir}/n", STATE_TEXT_SCHEMA).collect()
    assert _bag(back) == _bag(AWKWARD)
    assert all(r["state_name"] != "state_name" for r in back)


def test_single_gzip_file(spark, scratch_dir):
    sink_csv_single_gzip(_awkward(spark).repartition(4), f"{scratch_dir}/g")
    files = [f for f in os.listdir(f"{scratch_dir}/g") if f.startswith("part-")]
    assert len(files) == 1 and files[0].endswith(".csv.gz")
    with gzip.open(f"{scratch_dir}/g/{files[0]}", "rt") as fh:
        assert not fh.readline().startswith("state_name")
    assert _bag(scan_csv_gzip(spark, f"{scratch_dir}/g", STATE_TEXT_SCHEMA).collect()) == _bag(AWKWARD)


def test_header_mismatch_fails(spark, scratch_dir):
    swapped = _awkward(spark).select("state_code", "state_name", *STATE_TEXT_COLUMNS[2:])
    sink_csv_header(swapped, f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        scan_csv_header(spark, f"{scratch_dir}/bad", STATE_TEXT_SCHEMA).collect()


def test_headerless_unquoted_tree(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/t/a/b")
    with open(f"{scratch_dir}/t/a/b/one.csv", "w") as fh:
        fh.write('x"y,IN.AA,,\\N, 2 ,3\n')
    with open(f"{scratch_dir}/t/two.csv", "w") as fh:
        fh.write("p,IN.BB,c,1,2,3\np,IN.BB,c,1,2,3\n")
    rows = _bag(scan_csv_headerless(spark, f"{scratch_dir}/t", STATE_TEXT_SCHEMA).collect())
    assert rows == _bag([('x"y', "IN.AA", "", None, " 2 ", "3"), ("p", "IN.BB", "c", "1", "2", "3"),
                         ("p", "IN.BB", "c", "1", "2", "3")])


def test_partitioned_parquet_modes(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports")
    path = f"{scratch_dir}/raw"
    sink_parquet_partitioned(reports, path)
    assert _bag(scan_parquet_partitioned(spark, path).collect()) == _bag(reports.collect())
    folders = {d for d in os.listdir(path) if d.startswith("dateannounced=")}
    assert len(folders) == reports.select("dateannounced").distinct().count()
    assert any(f.endswith(".gz.parquet") for f in os.listdir(f"{path}/{sorted(folders)[0]}"))
    day = dt.date(2021, 4, 5)
    one_day = reports.where(F.col("dateannounced") == day)
    sink_parquet_partitioned(one_day.limit(1), path, mode="partitions")
    back = scan_parquet_partitioned(spark, path)
    assert back.where(F.col("dateannounced") == day).count() == 1
    assert back.where(F.col("dateannounced") != day).count() == reports.where(F.col("dateannounced") != day).count()
    assert back.where(F.col("dateannounced").isNull()).count() == reports.where("dateannounced IS NULL").count()
    rng = scan_parquet_partitioned(spark, path, dt.date(2020, 4, 1), dt.date(2020, 4, 30))
    assert rng.count() == reports.where(F.col("dateannounced").between(dt.date(2020, 4, 1), dt.date(2020, 4, 30))).count()


def test_incremental_extract_is_full_extract_on_control_dates(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports")
    control = read_table(spark, small_tables, "run_control")
    zones = Zones(scratch_dir)
    extract_cases_full(reports, zones)
    before = _bag(scan_parquet_partitioned(spark, zones.raw_cases).collect())
    extract_cases_incremental(reports, control, zones)
    extract_cases_incremental(reports, control, zones)
    after = _bag(scan_parquet_partitioned(spark, zones.raw_cases).collect())
    assert after == before


def test_staged_calendar_comes_from_the_raw_file(spark, scratch_dir):
    zones = Zones(scratch_dir)
    write_raw_calendar(spark, zones)
    lines = [r[0] for r in spark.read.text(zones.raw_calendar).collect()]
    assert len(lines) == 699 and lines[0] == "1,2020-01-01,2020,Jan,Wed,false,false"
    # A holiday and a number that does not fit, made up for this test.
    lines[:2] = ["1,2020-01-01,2020,Jan,Wed,FALSE,TRUE", "99999999999,2020-01-02,2020,Jan,Thu,FALSE,FALSE"]
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.mode("overwrite").text(zones.raw_calendar)
    stage_calendar(spark, zones)
    staged = {r["full_date"]: r for r in scan_csv_header(spark, zones.staging_calendar, STAGED_CALENDAR_SCHEMA).collect()}
    assert len(staged) == 699 and staged["2020-01-01"]["holiday"] and staged["2020-01-02"]["date_id"] is None


def test_appended_reports_join_the_earlier_ones(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports").select(*REPORT_COLUMNS)
    old, new = reports.where("entry_id % 2 = 0"), reports.where("entry_id % 2 = 1")
    sink_parquet_partitioned(old, scratch_dir, "dateannounced", "overwrite")
    sink_parquet_partitioned(new, scratch_dir, "dateannounced", "append")
    assert _bag(scan_parquet_partitioned(spark, scratch_dir).collect()) == _bag(reports.collect())


def test_refresh_copies_changed_dates_only(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports").select(*REPORT_COLUMNS)
    zones = Zones(scratch_dir)
    extract_cases_full(reports, zones)
    days = [r[0] for r in reports.where("dateannounced IS NOT NULL").select("dateannounced").distinct().orderBy("dateannounced").limit(5).collect()]
    on = F.col("dateannounced")
    changed = (
        reports.where((on != days[0]) | on.isNull())
        .withColumn("notes", F.when(on == days[1], "changed").otherwise(F.col("notes")))
        .withColumn("gender", F.when(on.isNull(), "?").otherwise(F.col("gender")))
    )
    # A value moves to the next column, and one row is repeated.
    changed = changed.withColumns({"source_2": F.when(on == days[2], F.col("source_1")).otherwise(F.col("source_2")), "source_1": F.when(on != days[2], F.col("source_1"))})
    changed = changed.union(changed.where(on == days[3]).limit(1))
    before = {r["dateannounced"]: r["count"] for r in reports.groupBy("dateannounced").count().collect()}
    untouched = sorted(os.listdir(f"{zones.raw_cases}/dateannounced={days[4]}"))
    found = {r["run_date"]: (r["source_reports"], r["raw_reports"]) for r in refresh_raw_zone(changed, zones).collect()}
    assert found.items() >= {days[0]: (0, before[days[0]]), days[1]: (before[days[1]],) * 2, days[3]: (before[days[3]] + 1, before[days[3]])}.items()
    assert set(found) - {days[2]} == {days[0], days[1], days[3]}
    assert {r[0] for r in spark.read.parquet(zones.run_control).collect()} == set(found)
    assert _bag(scan_parquet_partitioned(spark, zones.raw_cases).collect()) == _bag(changed.collect())
    assert sorted(os.listdir(f"{zones.raw_cases}/dateannounced={days[4]}")) == untouched
    assert refresh_raw_zone(changed, zones).collect() == []


def test_build_mart_rerun_is_identical(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports")
    states = read_table(spark, small_tables, "state_tracker")
    zones = Zones(scratch_dir)
    build_mart(spark, reports, states, zones)
    first = _bag(spark.read.parquet(zones.mart_fact).collect())
    build_mart(spark, reports, states, zones)
    assert _bag(spark.read.parquet(zones.mart_fact).collect()) == first
    assert sorted(r[0] for r in first) == list(range(1, len(first) + 1))


def test_sql_over_frames_leaves_no_view(spark, small_tables):
    reports = read_table(spark, small_tables, "case_reports")
    first = sql_over_frames(spark, "SELECT statecode, COUNT(*) AS n FROM {src} GROUP BY statecode", {"src": reports})
    second = sql_over_frames(spark, "SELECT * FROM {src} WHERE n > 100", {"src": first})
    assert second.count() >= 0
    assert [t for t in spark.catalog.listTables() if t.isTemporary] == []


def test_merge_state_dim_keeps_keys(spark, small_tables):
    prev = read_table(spark, small_tables, "state_dim_prev")
    tracker = read_table(spark, small_tables, "state_tracker")
    merged = {r["state_code"]: r for r in merge_state_dim(prev, tracker).collect()}
    old = {r["state_code"]: r["state_id"] for r in prev.collect()}
    for code, key in old.items():
        assert merged[code]["state_id"] == key
    new = sorted(c for c in merged if c not in old)
    top = max(old.values())
    assert [merged[c]["state_id"] for c in new] == list(range(top + 1, top + 1 + len(new)))
    assert len({r["state_id"] for r in merged.values()}) == len(merged)


def test_incremental_extract_fills_an_empty_zone_and_drops_what_is_gone(spark, small_tables, scratch_dir):
    reports = read_table(spark, small_tables, "case_reports")
    control = read_table(spark, small_tables, "run_control")
    days = [r[0] for r in control.where("run_date IS NOT NULL").distinct().collect()]
    zones = Zones(scratch_dir)
    extract_cases_incremental(reports, control, zones)
    wanted = reports.where(F.col("dateannounced").isin(days))
    assert _bag(scan_parquet_partitioned(spark, zones.raw_cases).collect()) == _bag(wanted.select(*REPORT_COLUMNS).collect())
    day = wanted.agg(F.min("dateannounced")).first()[0]
    extract_cases_incremental(reports.where(F.col("dateannounced") != day), control, zones)
    left = scan_parquet_partitioned(spark, zones.raw_cases)
    assert _bag(left.collect()) == _bag(wanted.where(F.col("dateannounced") != day).select(*REPORT_COLUMNS).collect())


def test_state_dimensions_have_declared_types_and_values(spark, small_tables, scratch_dir):
    zones = Zones(scratch_dir)
    columns = "state_name string, state_code string, capital string, latitude string, longitude string, population string"
    # States made up for this test.
    listed = [("Bree", "IN.BR", "Bree", " 12.97165 ", "N/A", "1,000"), ("Arda", "IN.AR", None, "", None, "\\N"), ("Bree", "IN.BR", "Bree", " 12.97165 ", "N/A", "1,000")]
    extract_states(spark.createDataFrame(listed, columns), zones)
    stage_states(spark, zones)
    load_state_dim(spark, zones)
    loaded = spark.read.parquet(zones.mart_states)
    assert [tuple(map(str, r)) for r in loaded.orderBy("state_id").collect()] == [
        ("1", "Arda", "IN.AR", "None", "None", "None", "\\N"),
        ("2", "Bree", "IN.BR", "Bree", "12.972", "None", "1,000"),
    ]
    merged = merge_state_dim_from_tables(spark, small_tables)
    assert [(f.name, f.dataType) for f in merged.schema] == [(f.name, f.dataType) for f in STATE_DIM_SCHEMA]


def test_catalog_writes_match_by_name_and_append(spark, scratch_dir):
    ensure_database(spark, "made_up", f"{scratch_dir}/made_up")
    first = spark.createDataFrame([(1, "a")], "id int, name string")
    sink_catalog_table(first, "made_up.things")
    sink_catalog_table(spark.createDataFrame([("b", 2)], "name string, id int"), "made_up.things", mode="append")
    assert sorted(map(tuple, scan_catalog_table(spark, "made_up", "things").collect())) == [(1, "a"), (2, "b")]


def test_calendar_jobs_mark_holidays_and_check_the_header(spark, small_tables, scratch_dir):
    zones = Zones(scratch_dir)
    holidays = read_table(spark, small_tables, "holidays")
    write_raw_calendar(spark, zones, holidays=holidays)
    stage_calendar(spark, zones)
    load_date_dim(spark, zones)
    days = {r["full_date_time"]: r for r in spark.read.parquet(zones.mart_dates).collect()}
    assert len(days) == 699 and days["2020-01-01"]["date_id"] == 1 and days["2020-01-01"]["day"] == "Wed"
    listed = {str(r[0]) for r in holidays.select("holiday_date").collect()}
    assert {d for d, r in days.items() if r["holiday"]} == listed & days.keys()
    sink_csv_header(spark.range(1).toDF("wrong"), zones.staging_calendar)
    with pytest.raises(Exception):
        load_date_dim(spark, zones)
    assert spark.read.parquet(zones.mart_dates).count() == 699
