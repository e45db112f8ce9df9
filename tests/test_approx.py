"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from epistar.plans.reports import approx_daily_confirmed_quantiles, approx_distinct_patients_by_state, counted
from epistar.workspace import read_table


def test_distinct_patients_within_five_percent(spark, tables):
    reports = read_table(spark, tables, "case_reports")
    approx = {r["statecode"]: (r["patients"], r["reports"]) for r in approx_distinct_patients_by_state(reports).collect()}
    exact = {
        r["statecode"]: (r["p"], r["n"])
        for r in reports.where("statecode IS NOT NULL AND patientnumber IS NOT NULL")
        .groupBy("statecode")
        .agg(F.countDistinct("patientnumber").alias("p"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for code, (p, n) in exact.items():
        assert approx[code][1] == n
        assert abs(approx[code][0] - p) <= 0.05 * p


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, v in enumerate(values) if (i + 1) >= q * n)
    ranks = [i for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_daily_quantiles_within_one_percent_of_rank(spark, tables):
    reports = read_table(spark, tables, "case_reports")
    got = {r["statecode"]: r for r in approx_daily_confirmed_quantiles(reports).collect()}
    daily = (
        counted(reports.where("dateannounced IS NOT NULL AND statecode IS NOT NULL"))
        .groupBy("statecode", "dateannounced")
        .agg(F.coalesce(F.sum(F.when(F.col("currentstatus") == "Hospitalized", F.col("count"))), F.lit(0)).alias("c"))
        .collect()
    )
    per_state = defaultdict(list)
    for r in daily:
        per_state[r["statecode"]].append(r["c"])
    assert set(got) == set(per_state)
    for code, values in per_state.items():
        assert got[code]["days"] == len(values)
        assert _rank_ok(values, got[code]["p50"], 0.5)
        assert _rank_ok(values, got[code]["p90"], 0.9)
