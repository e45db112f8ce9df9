"""Jobs over whole reports shuffle them no more often than needed."""

from __future__ import annotations

import re

from epistar.plans import cleaning, merge, publishing
from epistar.schemas import REPORT_SCHEMA


def _reports(spark, path, n=1000):
    """Reports made up for this test, with long notes."""
    given = {"entry_id": "id", "detectedstate": "'One'", "statecode": "'AA'", "detecteddistrict": "'x'", "notes": "repeat(sha2(string(id), 512), 4)"}
    columns = [f"CAST({given.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in REPORT_SCHEMA]
    spark.range(n).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


def test_merge_compares_current_reports_where_they_are_written(spark, small_tables, scratch_dir):
    reports = _reports(spark, f"{scratch_dir}/reports")
    merged = merge.merge_report_sources(reports.union(reports), spark.read.parquet(f"{small_tables}/legacy_reports.parquet").limit(0))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(entry_id#\d+L?, statepatientnumber", plan)) <= 1
    assert merged.count() == 1000


def test_cleaning_broadcasts_names(spark, scratch_dir):
    reports = _reports(spark, f"{scratch_dir}/reports")
    spark.createDataFrame([("One", "IN.AA")], "state_name string, state_code string").write.parquet(f"{scratch_dir}/states")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        cleaned = cleaning.clean_case_reports(reports, spark.read.parquet(f"{scratch_dir}/states"))
        assert "SortMergeJoin" not in cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_publishing_keeps_few_entries_of_large_groups(spark, scratch_dir, monkeypatch):
    written, materialize = [], publishing.materialize

    def counted(*args):
        written.append((result := materialize(*args)).count())
        return result

    monkeypatch.setattr(publishing, "materialize", counted)
    assert publishing.published_reports(_reports(spark, f"{scratch_dir}/reports")).count() == 1000
    assert max(written) == publishing.SMALLEST_GROUP
