"""The state dimension with its history: one row for each version of a state and the days it held.

A report belongs to the version that was valid on its date. Versions and days are sorted together for
each state, and every day takes the last version that began before it, so days are never compared with
all versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.functions.text import prefix_code
from epistar.plans.mart import choose_state_members, typed_states
from epistar.plans.merge import replace_table_atomically
from epistar.sinks.catalog import ensure_database
from epistar.workspace import read_table, run_folder

STATE_VALUES = ["state_name", "capital", "latitude", "longitude", "population"]
HISTORY_COLUMNS = ["state_code", "valid_from", "valid_to", *STATE_VALUES]
#: When the earlier dimension's rows began to hold, and when the current state list came into force.
HISTORY_START, LIST_START = dt.date(2020, 1, 1), dt.date(2021, 4, 1)


def first_history(dimension: DataFrame, start: dt.date) -> DataFrame:
    """A history in which every member of a dimension holds since ``start``.

    If a state code repeats, its row with the smallest state_id counts.
    """
    members = dimension.groupBy("state_code").agg(F.min_by(F.struct(*STATE_VALUES), "state_id").alias("v")).select("state_code", "v.*")
    members = members.withColumns({"valid_from": F.lit(start), "valid_to": F.lit(None).cast("date")})
    kinds = {c: F.col(c).cast("decimal(10,3)" if c in ("latitude", "longitude") else "string") for c in STATE_VALUES}
    return members.withColumns(kinds).select(*HISTORY_COLUMNS)


def update_history(history: DataFrame, state_list: DataFrame, start: dt.date) -> DataFrame:
    """The history after a new state list came into force on ``start``.

    Open versions that equal the list stay open. Versions of states that changed or that the list lacks
    end on the day before, and changed and new states get a version from ``start``. Ended versions stay
    as they are. A version that itself began on ``start`` or later is replaced, so a corrected list can
    be loaded for the same day, and the same list again changes nothing.
    """
    members, _ = choose_state_members(state_list)
    listed = typed_states(members).select(F.col("state_code").alias("listed_code"), F.struct(*STATE_VALUES).alias("listed"))
    is_open = F.col("valid_to").isNull()
    pairs = history.where(is_open).join(listed, F.col("state_code") == F.col("listed_code"), "full")
    same = F.struct(*STATE_VALUES).eqNullSafe(F.col("listed")) & F.col("state_code").isNotNull() & F.col("listed_code").isNotNull()

    def version(code: str, begins: object, ends: object, values: str) -> object:
        fields = [F.col(f"{values}{c}").alias(c) for c in STATE_VALUES]
        return F.struct(F.col(code).alias("state_code"), begins.alias("valid_from"), ends.cast("date").alias("valid_to"), *fields)

    kept = F.when(same, version("state_code", F.col("valid_from"), F.lit(None), ""))
    ended = F.when(~same & (F.col("valid_from") < F.lit(start)), version("state_code", F.col("valid_from"), F.lit(start - dt.timedelta(days=1)), ""))
    begun = F.when(~same & F.col("listed_code").isNotNull(), version("listed_code", F.lit(start), F.lit(None), "listed."))
    current = pairs.select(F.inline(F.array_compact(F.array(kept, ended, begun))))
    return history.where(~is_open).select(*HISTORY_COLUMNS).unionByName(current)


def versions_on(days: DataFrame, history: DataFrame) -> DataFrame:
    """Add to each (state_code, day, ...) the ``valid_from`` of the version that held on that day, else NULL."""
    others = [c for c in days.columns if c not in ("state_code", "day")]
    begins = history.select("state_code", F.col("valid_from").alias("day"), F.struct("valid_from", "valid_to").alias("version"))
    both = days.withColumn("is_day", F.lit(True)).unionByName(begins, allowMissingColumns=True)
    order = Window.partitionBy("state_code").orderBy("day", F.col("is_day").asc_nulls_first())
    last = both.withColumn("version", F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))).where("is_day")
    holds = F.col("version.valid_to").isNull() | (F.col("day") <= F.col("version.valid_to"))
    return last.select("state_code", "day", *others, F.when(holds, F.col("version.valid_from")).alias("valid_from"))


def reports_by_version(reports: DataFrame, history: DataFrame) -> DataFrame:
    """The history with the number of reports, repeats counted, that fall into each version."""
    days = reports.groupBy(prefix_code("statecode").alias("state_code"), F.col("dateannounced").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counts = versions_on(days.where("state_code IS NOT NULL AND day IS NOT NULL"), history)
    counts = counts.groupBy("state_code", "valid_from").agg(F.sum("n").alias("reports"))
    return history.join(counts, ["state_code", "valid_from"], "left").select(*HISTORY_COLUMNS, F.coalesce("reports", F.lit(0)).alias("reports"))


def load_state_history(spark: SparkSession, state_list: DataFrame, start: dt.date, table: str, folder: str) -> None:
    """Bring the history in catalog ``table`` up to date with a state list, replacing it at once."""
    replace_table_atomically(spark, update_history(spark.table(table), state_list, start), table, folder)


def job_load_state_history_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Begin a history with the earlier dimension, load the current list, and count reports by version."""
    root = run_folder(spark, "load_state_history", tables)
    ensure_database(spark, "mart", f"{root}/mart")
    table = f"mart.state_history_{root.rsplit('_', 1)[-1]}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # an external table of an earlier run; its files stay
    replace_table_atomically(spark, first_history(read_table(spark, tables, "state_dim_prev"), HISTORY_START), table, f"{root}/history")
    load_state_history(spark, read_table(spark, tables, "state_tracker"), LIST_START, table, f"{root}/history")
    return reports_by_version(read_table(spark, tables, "case_reports"), spark.table(table))


def _coordinate(column: str) -> str:
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    return f"CASE WHEN regexp_matches({text}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN try_cast({text} AS DECIMAL(10, 3)) END AS {column}"


# Both versions of every state, with the reports announced while they held.
STATE_HISTORY_SQL = f"""
WITH old AS (SELECT state_code, arg_min(struct_pack(n := state_name, c := capital, a := CAST(latitude AS DECIMAL(10, 3)),
               o := CAST(longitude AS DECIMAL(10, 3)), p := CAST(population AS VARCHAR)), state_id) AS v FROM state_dim_prev GROUP BY state_code),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY state_name NULLS FIRST, capital NULLS FIRST,
             latitude NULLS FIRST, longitude NULLS FIRST, population NULLS FIRST) AS place FROM state_tracker),
new AS (SELECT state_code, struct_pack(n := state_name, c := capital, a := latitude, o := longitude, p := population) AS v
        FROM (SELECT state_code, state_name, capital, {_coordinate("latitude")}, {_coordinate("longitude")}, population FROM ranked WHERE place = 1)),
versions AS (
  SELECT old.state_code, DATE '2020-01-01' AS valid_from, CASE WHEN new.v IS DISTINCT FROM old.v THEN DATE '2021-03-31' END AS valid_to, old.v
  FROM old LEFT JOIN new USING (state_code)
  UNION ALL
  SELECT new.state_code, DATE '2021-04-01', NULL, new.v FROM new LEFT JOIN old USING (state_code) WHERE new.v IS DISTINCT FROM old.v)
SELECT state_code, valid_from, valid_to, v.n AS state_name, v.c AS capital, v.a AS latitude, v.o AS longitude, v.p AS population,
  (SELECT count(*) FROM case_reports r WHERE 'IN.' || r.statecode = versions.state_code AND r.dateannounced >= valid_from
     AND r.dateannounced <= coalesce(valid_to, DATE '9999-12-31')) AS reports
FROM versions
"""
