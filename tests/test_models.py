"""The forecast and the outcome classifier, judged on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epistar.plans.models import forecast_state_confirmed, last_full_day, predict_report_outcome
from epistar.plans.reports import counted
from epistar.workspace import read_table


# Forecast origins of a rolling-origin backtest across both waves and the quiet months.
ORIGINS = [dt.date(2020, 12, 31), dt.date(2021, 4, 15), dt.date(2021, 6, 30), dt.date(2021, 10, 31)]


def test_forecast_backtest_beats_zero_forecast(spark, tables):
    reports = read_table(spark, tables, "case_reports")
    sse_model = sse_zero = sse_mean = 0.0
    for cutoff in ORIGINS:
        held_start, held_end = cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=14)
        fc = forecast_state_confirmed(reports, origin=cutoff).collect()
        per_state = {}
        for r in fc:
            per_state.setdefault(r["statecode"], []).append(r)
        assert all(sorted(x["horizon"] for x in rows) == list(range(1, 15)) for rows in per_state.values())
        assert all(r["forecast"] >= 0 for r in fc)
        actual = {
            (r["statecode"], r["dateannounced"]): r["c"]
            for r in counted(reports.where(F.col("dateannounced").between(held_start, held_end)))
            .groupBy("statecode", "dateannounced")
            .agg(F.coalesce(F.sum(F.when(F.col("currentstatus") == "Hospitalized", F.col("count"))), F.lit(0)).alias("c"))
            .collect()
        }
        for r in fc:
            truth = actual.get((r["statecode"], r["forecast_date"]), 0)
            sse_model += (r["forecast"] - truth) ** 2
            sse_zero += truth**2
            sse_mean += (r["level"] - truth) ** 2
    assert sse_model < sse_zero
    assert sse_model < 1.5 * sse_mean  # the trend may not cost much against the last week's mean


def test_forecast_starts_after_the_last_full_day(spark, tables):
    reports = read_table(spark, tables, "case_reports")
    assert last_full_day(reports) == dt.date(2021, 12, 31)
    starts = forecast_state_confirmed(reports).where("horizon = 1").select("forecast_date").distinct().collect()
    assert [r[0] for r in starts] == [dt.date(2022, 1, 1)]


def _auc(rows):
    pos = [r["p_deceased"] for r in rows if r["actual"] == "Deceased"]
    neg = [r["p_deceased"] for r in rows if r["actual"] == "Recovered"]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_scores_every_closed_case(spark, tables):
    reports = read_table(spark, tables, "case_reports")
    rows = predict_report_outcome(reports).collect()
    closed = reports.where(F.col("currentstatus").isin("Deceased", "Recovered")).count()
    assert len(rows) == closed
    assert all(0.0 <= r["p_deceased"] <= 1.0 for r in rows)
    assert {r["split"] for r in rows} == {"train", "test"}
    assert {r["predicted"] for r in rows} <= {"Deceased", "Recovered"}


def test_classifier_learns_a_known_age_effect(spark):
    # Made-up closed cases: older patients die far more often, with some noise.
    from epistar.schemas import REPORT_COLUMNS, REPORT_SCHEMA

    rows = []
    for i in range(4000):
        age = (i * 37) % 90
        noisy = (i * 7919) % 100
        status = "Deceased" if (age > 60 and noisy < 80) or (age <= 60 and noisy < 5) else "Recovered"
        v = dict.fromkeys(REPORT_COLUMNS)
        v.update(entry_id=i, agebracket=str(age), gender="MF"[i % 2], statecode="KA", currentstatus=status,
                 typeoftransmission="Local")
        rows.append(tuple(v[c] for c in REPORT_COLUMNS))
    scored = predict_report_outcome(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    held_out = [r for r in scored if r["split"] == "test"]
    assert _auc(held_out) > 0.85
