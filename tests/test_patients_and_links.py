"""Distinct patients from stored sketches, and links between reports, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from epistar.plans.linking import  link_legacy_reports_from_tables, link_reports
from epistar.plans.patients import patients_by_period, write_daily_patients
from epistar.workspace import read_table


def test_periods_are_answered_from_daily_sketches(spark, tables, scratch_dir):
    reports = read_table(spark, tables, "case_reports")
    months = defaultdict(set)
    for day, patient in reports.where("patientnumber IS NOT NULL AND dateannounced IS NOT NULL").select("dateannounced", "patientnumber").collect():
        months[day.replace(day=1)].add(patient)
    cut = dt.date(2021, 1, 10)
    write_daily_patients(reports.where(F.col("dateannounced") < cut), scratch_dir)
    before = {day: os.listdir(f"{scratch_dir}/{day}") for day in os.listdir(scratch_dir) if day.startswith("day=")}
    write_daily_patients(reports.where(F.col("dateannounced") >= cut), scratch_dir)
    assert all(os.listdir(f"{scratch_dir}/{day}") == files for day, files in before.items())
    rows = patients_by_period(spark, scratch_dir).collect()
    assert len({(r["first_month"], r["last_month"]) for r in rows}) == len(rows) == 300
    for first, last, patients in rows:
        exact = len(set().union(*(found for month, found in months.items() if first <= month <= last)))
        assert abs(patients - exact) <= 0.05 * exact


def test_links_find_reports_whose_patient_was_hidden(spark, small_tables):
    """Copies without a patient number, under other entry ids, mostly find the report they came from."""
    reports = read_table(spark, small_tables, "case_reports").dropDuplicates(["entry_id"])
    hidden = reports.withColumn("patientnumber", F.lit(None).cast("string"))
    copies = hidden.where("entry_id % 3 = 0").withColumns({"entry_id": F.col("entry_id") + 1_000_000, "currentstatus": F.lit("changed")})
    links = link_reports(copies, hidden).collect()
    right = sum(r["legacy_entry_id"] - 1_000_000 == r["entry_id"] for r in links)
    assert len(links) > 1000 and right > 0.95 * len(links)
