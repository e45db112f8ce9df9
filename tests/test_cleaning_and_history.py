"""Cleaned reports and the state history, on made-up rows and against DuckDB."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from epistar.plans.cleaning import CLEAN_CASE_REPORTS_SQL, clean_case_reports, job_clean_case_reports_from_tables
from epistar.plans.history import (
    STATE_HISTORY_SQL,
    job_load_state_history_from_tables,
)
from epistar.schemas import REPORT_COLUMNS, REPORT_SCHEMA, STATE_TEXT_SCHEMA

# States made up for these tests.
STATES = [("Ardā", " in.ar", "A", "1", "2", "9"), ("Bree", "IN.BR ", "B", "1", "2", "9"), ("Twice", "IN.T1", None, None, None, None), ("twice ", "IN.T2", None, None, None, None)]


def test_cleaned_spellings(spark):
    given = [  # code, named state, district, status
        (" ar", None, "Low\tmoor ", "hospitalized\n"),
        ("AR", None, "LOW\tMOOR", "Deceased?"),
        ("AR", None, "low\tmoor", ""),
        ("zz", "ARDĀ", "low\tmoor", None),
        (None, "twice", "Low\tmoor", "RECOVERED"),
        ("xx", "bree ", None, " migrated_other"),
        ("IN.BR", "nowhere", "Māl", "Recovered"),
        ("IN.BR", "nowhere", "Māl", "Recovered"),
        ("IN.BR", None, "MĀL", "Recovered"),
    ]
    rows = [dict.fromkeys(REPORT_COLUMNS) | dict(entry_id=i, statecode=c, detectedstate=s, detecteddistrict=d, currentstatus=x) for i, (c, s, d, x) in enumerate(given)]
    reports = spark.createDataFrame([tuple(r.values()) for r in rows], REPORT_SCHEMA)
    states = spark.createDataFrame(STATES, STATE_TEXT_SCHEMA)
    cleaned = clean_case_reports(reports, states)
    got = [(r["statecode"], r["detecteddistrict"], r["currentstatus"]) for r in cleaned.orderBy("entry_id").collect()]
    assert got == [
        ("AR", "low\tmoor", "Hospitalized"), ("AR", "low\tmoor", "Deceased?"), ("AR", "low\tmoor", ""), ("AR", "low\tmoor", None),
        (None, "Low\tmoor", "Recovered"), ("BR", None, "Migrated_Other"),
        ("IN.BR", "Māl", "Recovered"), ("IN.BR", "Māl", "Recovered"), ("IN.BR", "Māl", "Recovered"),
    ]
