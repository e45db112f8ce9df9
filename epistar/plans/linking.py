"""Link legacy reports that name no patient to the current reports they resemble most."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.operators.mapping import conform_legacy_reports
from epistar.schemas import REPORT_COLUMNS
from epistar.workspace import read_table

#: Reports are only compared if these are equal, NULL being equal to NULL.
BLOCK = ["dateannounced", "statecode", "detecteddistrict"]
COMPARED = [c for c in REPORT_COLUMNS if c not in (*BLOCK, "entry_id", "patientnumber")]


def link_reports(older: DataFrame, reports: DataFrame) -> DataFrame:
    """For each entry id of ``older``, the report with the most equal values, and their number.

    Both tables are in the job layout; rows with a patient number take no part, and entry ids are never
    compared. Reports of one day and district are candidates. Equal rows are compared once. In a tie the
    smallest entry id wins; without a candidate both values are NULL.
    """

    def distinct(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.where("patientnumber IS NULL").groupBy(*keys, *BLOCK, *COMPARED).agg(F.min("entry_id").alias("first_id"))

    a, b = distinct(older, ["entry_id"]).alias("a"), distinct(reports, []).alias("b")
    together = reduce(lambda x, y: x & y, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in BLOCK))
    score = reduce(add, (F.coalesce((F.col(f"a.{c}") == F.col(f"b.{c}")).cast("int"), F.lit(0)) for c in COMPARED))
    # Least by negative score, then by id; without a candidate, the id is NULL.
    pairs = a.join(b, together, "left").select("a.entry_id", F.when(F.col("b.first_id").isNotNull(), F.struct((-score).alias("score"), F.col("b.first_id").alias("id"))).alias("link"))
    best = pairs.groupBy(F.col("entry_id").alias("legacy_entry_id")).agg(F.min("link").alias("link"))
    return best.select("legacy_entry_id", F.col("link.id").alias("entry_id"), (-F.col("link.score")).alias("score"))


def link_legacy_reports_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return link_reports(conform_legacy_reports(read_table(spark, tables, "legacy_reports")), read_table(spark, tables, "case_reports"))
