"""Reports over the case reports: daily, cumulative, rolling, ranked and demographic views.

Every report first collapses reports into small aggregates with map-side partial sums
(a group key holding a third of all rows costs one partial row per task, not a hot
task), and only then applies windows, ranks or joins to those aggregates, whose size is
bounded by states x days or states x districts rather than by the number of reports.
Each ``*_from_tables(spark, tables)`` function reads the input tables from the folder
``tables`` and returns the report.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epistar.functions.text import ascii_trim, lenient_int, prefix_code, text_to_date
from epistar.operators.aggregates import status_sum, status_sums
from epistar.operators.calendar import calendar_size
from epistar.operators.lookups import calendar_keys
from epistar.plans.mart import state_keys
from epistar.plans.sqlparts import (
    CALENDAR_CTE,
    COUNTED_CTE,
    OUTCOME_SUMS_SQL,
    STATE_KEYS_CTE,
    status_sum_sql,
)
from epistar.schemas import CALENDAR_END, CALENDAR_START, CONFIRMED, DECEASED, RECOVERED
from epistar.workspace import read_table

OUTCOMES = ["confirmed", "deceased", "recovered"]


def counted(reports: DataFrame) -> DataFrame:
    return reports.withColumn("count", lenient_int("numcases"))


def _reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "case_reports")


# --- daily totals per state -------------------------------------------------------------


def state_daily_totals(reports: DataFrame) -> DataFrame:
    """Confirmed, deceased, recovered and report count per (dateannounced, statecode)."""
    dated = counted(reports.where(F.col("dateannounced").isNotNull()))
    return status_sums(dated, ["dateannounced", "statecode"], reports="reports")


def state_daily_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return state_daily_totals(_reports(spark, tables))


STATE_DAILY_TOTALS_SQL = f"""
WITH {COUNTED_CTE}
SELECT dateannounced, statecode, {OUTCOME_SUMS_SQL}, CAST(COUNT(*) AS BIGINT) AS reports
FROM counted WHERE dateannounced IS NOT NULL
GROUP BY dateannounced, statecode
"""


def _state_days(reports: DataFrame) -> DataFrame:
    """Daily outcome sums per (statecode, dateannounced), both non-NULL."""
    known = counted(reports.where(F.col("dateannounced").isNotNull() & F.col("statecode").isNotNull()))
    return status_sums(known, ["statecode", "dateannounced"])


def _by_state_in_date_order() -> Window:
    return Window.partitionBy("statecode").orderBy("dateannounced")


def cumulative_state_totals(reports: DataFrame) -> DataFrame:
    """Running confirmed, deceased and recovered totals per state up to each reporting date."""
    w = _by_state_in_date_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _state_days(reports).select(
        "statecode",
        "dateannounced",
        *[F.sum(c).over(w).alias(f"cum_{c}") for c in OUTCOMES],
    )


def cumulative_state_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return cumulative_state_totals(_reports(spark, tables))


_STATE_DAYS_CTE = f"""{COUNTED_CTE},
days AS (SELECT statecode, dateannounced, {OUTCOME_SUMS_SQL} FROM counted
         WHERE dateannounced IS NOT NULL AND statecode IS NOT NULL GROUP BY statecode, dateannounced)"""

CUMULATIVE_STATE_TOTALS_SQL = f"""
WITH {_STATE_DAYS_CTE}
SELECT statecode, dateannounced,
  CAST(SUM(confirmed) OVER w AS BIGINT) AS cum_confirmed,
  CAST(SUM(deceased) OVER w AS BIGINT) AS cum_deceased,
  CAST(SUM(recovered) OVER w AS BIGINT) AS cum_recovered
FROM days
WINDOW w AS (PARTITION BY statecode ORDER BY dateannounced ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def active_cases_by_state(reports: DataFrame) -> DataFrame:
    """Cumulative confirmed minus deceased minus recovered per state and reporting date."""
    w = _by_state_in_date_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = _state_days(reports)
    net = F.col("confirmed") - F.col("deceased") - F.col("recovered")
    return days.select("statecode", "dateannounced", F.sum(net).over(w).alias("active"))


def active_cases_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return active_cases_by_state(_reports(spark, tables))


ACTIVE_CASES_BY_STATE_SQL = f"""
WITH {_STATE_DAYS_CTE}
SELECT statecode, dateannounced,
  CAST(SUM(confirmed - deceased - recovered) OVER (PARTITION BY statecode ORDER BY dateannounced
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS active
FROM days
"""


def rolling_7day_confirmed(reports: DataFrame) -> DataFrame:
    """Seven-calendar-day average of daily confirmed cases; days without reports count 0."""
    day_number = F.unix_date(F.col("dateannounced"))
    w = Window.partitionBy("statecode").orderBy(day_number).rangeBetween(-6, 0)
    return _state_days(reports).select(
        "statecode",
        "dateannounced",
        "confirmed",
        (F.sum("confirmed").over(w) / F.lit(7.0)).alias("avg_7d"),
    )


def rolling_7day_confirmed_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return rolling_7day_confirmed(_reports(spark, tables))


ROLLING_7DAY_CONFIRMED_SQL = f"""
WITH {_STATE_DAYS_CTE},
numbered AS (SELECT *, date_diff('day', DATE '1970-01-01', dateannounced) AS dn FROM days)
SELECT statecode, dateannounced, confirmed,
  CAST(SUM(confirmed) OVER (PARTITION BY statecode ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
       AS DOUBLE) / 7.0 AS avg_7d
FROM numbered
"""


def daily_change_by_state(reports: DataFrame) -> DataFrame:
    """Change in daily confirmed cases from each state's previous reporting date."""
    w = _by_state_in_date_order()
    days = _state_days(reports)
    return days.select(
        "statecode",
        "dateannounced",
        "confirmed",
        F.lag("dateannounced").over(w).alias("prev_date"),
        (F.col("confirmed") - F.lag("confirmed").over(w)).alias("change"),
    )


def daily_change_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return daily_change_by_state(_reports(spark, tables))


DAILY_CHANGE_BY_STATE_SQL = f"""
WITH {_STATE_DAYS_CTE}
SELECT statecode, dateannounced, confirmed,
  LAG(dateannounced) OVER (PARTITION BY statecode ORDER BY dateannounced) AS prev_date,
  CAST(confirmed - LAG(confirmed) OVER (PARTITION BY statecode ORDER BY dateannounced) AS BIGINT) AS change
FROM days
"""


# --- whole-period views ------------------------------------------------------------------


def top_districts_per_state(reports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the most confirmed cases per state (ties by name)."""
    known = counted(reports.where(F.col("statecode").isNotNull() & F.col("detecteddistrict").isNotNull()))
    districts = known.groupBy("statecode", "detecteddistrict").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed")
    )
    w = Window.partitionBy("statecode").orderBy(F.col("confirmed").desc(), F.col("detecteddistrict").asc())
    ranked = districts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("statecode", "rank", "detecteddistrict", "confirmed")


def top_districts_per_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return top_districts_per_state(_reports(spark, tables))


TOP_DISTRICTS_PER_STATE_SQL = f"""
WITH {COUNTED_CTE},
d AS (SELECT statecode, detecteddistrict, {status_sum_sql("Hospitalized", "confirmed")}
      FROM counted WHERE statecode IS NOT NULL AND detecteddistrict IS NOT NULL
      GROUP BY statecode, detecteddistrict),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY statecode ORDER BY confirmed DESC, detecteddistrict ASC)
      AS INTEGER) AS rank FROM d)
SELECT statecode, rank, detecteddistrict, confirmed FROM r WHERE rank <= 5
"""


def totals_rollup_state_district(reports: DataFrame) -> DataFrame:
    """Totals per (state, district) (level 0), per state (level 1) and overall (level 2)."""
    rolled = counted(reports).rollup("statecode", "detecteddistrict").agg(
        F.grouping_id().alias("gid"),
        *[status_sum("currentstatus", "count", s).alias(n) for n, s in zip(OUTCOMES, [CONFIRMED, DECEASED, RECOVERED])],
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "statecode", "detecteddistrict", *OUTCOMES)


def totals_rollup_state_district_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return totals_rollup_state_district(_reports(spark, tables))


TOTALS_ROLLUP_STATE_DISTRICT_SQL = f"""
WITH {COUNTED_CTE}
SELECT CAST(CASE GROUPING(statecode, detecteddistrict) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  statecode, detecteddistrict, {OUTCOME_SUMS_SQL}
FROM counted GROUP BY ROLLUP (statecode, detecteddistrict)
"""


def monthly_state_totals(reports: DataFrame) -> DataFrame:
    """Outcome totals per (statecode, year, month) of the announcement date."""
    dated = counted(reports.where(F.col("dateannounced").isNotNull()))
    keyed = dated.withColumn("year", F.year("dateannounced").cast("int")).withColumn(
        "month", F.month("dateannounced").cast("int")
    )
    return status_sums(keyed, ["statecode", "year", "month"])


def monthly_state_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_state_totals(_reports(spark, tables))


MONTHLY_STATE_TOTALS_SQL = f"""
WITH {COUNTED_CTE}
SELECT statecode, CAST(year(dateannounced) AS INTEGER) AS year, CAST(month(dateannounced) AS INTEGER) AS month,
  {OUTCOME_SUMS_SQL}
FROM counted WHERE dateannounced IS NOT NULL GROUP BY ALL
"""


def weekend_weekday_totals(reports: DataFrame) -> DataFrame:
    """Confirmed cases and distinct reporting days on weekends versus weekdays per state."""
    dated = counted(reports.where(F.col("dateannounced").isNotNull()))
    keyed = dated.withColumn("weekend", F.dayofweek("dateannounced").isin(1, 7))
    return keyed.groupBy("statecode", "weekend").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed"),
        F.countDistinct("dateannounced").alias("days"),
    )


def weekend_weekday_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return weekend_weekday_totals(_reports(spark, tables))


WEEKEND_WEEKDAY_TOTALS_SQL = f"""
WITH {COUNTED_CTE}
SELECT statecode, dayofweek(dateannounced) IN (0, 6) AS weekend,
  {status_sum_sql("Hospitalized", "confirmed")}, CAST(COUNT(DISTINCT dateannounced) AS BIGINT) AS days
FROM counted WHERE dateannounced IS NOT NULL GROUP BY ALL
"""


def holiday_report_totals(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Confirmed cases and reports announced on each distinct holiday date, all states."""
    dated = counted(reports.where(F.col("dateannounced").isNotNull()))
    daily = dated.groupBy("dateannounced").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed"),
        F.count(F.lit(1)).alias("reports"),
    )
    days = holidays.select("holiday_date").where(F.col("holiday_date").isNotNull()).distinct()
    joined = days.join(daily, days["holiday_date"] == daily["dateannounced"], "left")
    return joined.select(
        "holiday_date",
        F.coalesce("confirmed", F.lit(0).cast("bigint")).alias("confirmed"),
        F.coalesce("reports", F.lit(0).cast("bigint")).alias("reports"),
    )


def holiday_report_totals_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return holiday_report_totals(_reports(spark, tables), read_table(spark, tables, "holidays"))


HOLIDAY_REPORT_TOTALS_SQL = f"""
WITH {COUNTED_CTE},
daily AS (SELECT dateannounced, {status_sum_sql("Hospitalized", "confirmed")}, COUNT(*) AS reports
          FROM counted WHERE dateannounced IS NOT NULL GROUP BY dateannounced),
h AS (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
SELECT h.holiday_date, CAST(COALESCE(confirmed, 0) AS BIGINT) AS confirmed, CAST(COALESCE(reports, 0) AS BIGINT) AS reports
FROM h LEFT JOIN daily ON h.holiday_date = daily.dateannounced
"""


def case_fatality_ratio_by_state(reports: DataFrame) -> DataFrame:
    """Deceased over confirmed per state code; NULL when confirmed is 0 or less."""
    known = counted(reports.where(F.col("statecode").isNotNull()))
    sums = status_sums(known, ["statecode"], measures={"confirmed": CONFIRMED, "deceased": DECEASED})
    cfr = F.when(F.col("confirmed") > 0, F.col("deceased").cast("double") / F.col("confirmed"))
    return sums.select("statecode", "confirmed", "deceased", cfr.alias("cfr"))


def case_fatality_ratio_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return case_fatality_ratio_by_state(_reports(spark, tables))


CASE_FATALITY_RATIO_BY_STATE_SQL = f"""
WITH {COUNTED_CTE},
s AS (SELECT statecode, {status_sum_sql("Hospitalized", "confirmed")}, {status_sum_sql("Deceased", "deceased")}
      FROM counted WHERE statecode IS NOT NULL GROUP BY statecode)
SELECT statecode, confirmed, deceased,
  CASE WHEN confirmed > 0 THEN CAST(deceased AS DOUBLE) / confirmed END AS cfr FROM s
"""


def population_count(c) -> F.Column:
    """Population text as bigint: commas and outer blanks removed, then ASCII digits only."""
    digits = F.regexp_replace(ascii_trim(c), ",", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def cases_per_million_by_state(reports: DataFrame, state_list: DataFrame) -> DataFrame:
    """Confirmed cases per million inhabitants for each state of the state list.

    Confirmed cases are summed per report state code first (a few rows per state), then
    matched to the list by prefixed code. A code listed with different populations gets
    NULL population.
    """
    by_code = counted(reports.where(F.col("statecode").isNotNull())).groupBy("statecode").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed")
    )
    by_code = by_code.select(prefix_code("statecode").alias("code"), "confirmed")
    states = (
        state_list.select("state_code", population_count("population").alias("pop"))
        .groupBy("state_code")
        .agg(F.min("pop").alias("lo"), F.max("pop").alias("hi"))
        .select("state_code", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("population"))
    )
    joined = states.join(by_code, states["state_code"] == by_code["code"], "left")
    confirmed = F.coalesce("confirmed", F.lit(0).cast("bigint"))
    per_million = F.when(F.col("population") > 0, confirmed * F.lit(1_000_000.0) / F.col("population"))
    return joined.select("state_code", "population", confirmed.alias("confirmed"), per_million.alias("per_million"))


def cases_per_million_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return cases_per_million_by_state(_reports(spark, tables), read_table(spark, tables, "state_tracker"))


CASES_PER_MILLION_BY_STATE_SQL = f"""
WITH {COUNTED_CTE},
c AS (SELECT 'IN.' || statecode AS code, {status_sum_sql("Hospitalized", "confirmed")}
      FROM counted WHERE statecode IS NOT NULL GROUP BY statecode),
p AS (SELECT state_code,
        CASE WHEN regexp_matches(replace(trim(population, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ',', ''), '^[0-9]+$')
             THEN TRY_CAST(replace(trim(population, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), ',', '') AS BIGINT) END AS pop
      FROM state_tracker),
s AS (SELECT state_code, CASE WHEN MIN(pop) = MAX(pop) THEN MIN(pop) END AS population FROM p GROUP BY state_code)
SELECT s.state_code, s.population, CAST(COALESCE(c.confirmed, 0) AS BIGINT) AS confirmed,
  CASE WHEN s.population > 0 THEN CAST(COALESCE(c.confirmed, 0) AS DOUBLE) * 1000000.0 / s.population END AS per_million
FROM s LEFT JOIN c ON s.state_code = c.code
"""


def first_report_date_by_district(reports: DataFrame) -> DataFrame:
    """First and last announcement date and report count per (statecode, district)."""
    known = reports.where(F.col("statecode").isNotNull() & F.col("detecteddistrict").isNotNull())
    return known.groupBy("statecode", "detecteddistrict").agg(
        F.min("dateannounced").alias("first_date"),
        F.max("dateannounced").alias("last_date"),
        F.count(F.lit(1)).alias("reports"),
    )


def first_report_date_by_district_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return first_report_date_by_district(_reports(spark, tables))


FIRST_REPORT_DATE_BY_DISTRICT_SQL = """
SELECT statecode, detecteddistrict, MIN(dateannounced) AS first_date, MAX(dateannounced) AS last_date,
  CAST(COUNT(*) AS BIGINT) AS reports
FROM case_reports WHERE statecode IS NOT NULL AND detecteddistrict IS NOT NULL
GROUP BY statecode, detecteddistrict
"""


def complete_state_date_grid(
    spark: SparkSession, reports: DataFrame, state_list: DataFrame, start=CALENDAR_START, end=CALENDAR_END
) -> DataFrame:
    """Daily confirmed cases for every (state, calendar day) pair, 0 where nothing was reported.

    The grid is generated per state member by expanding the calendar's key range (its size is
    states x days, both dimension sizes), then filled from the daily per-state aggregate.
    """
    keys = state_keys(state_list)
    n_days = calendar_size(start, end)
    grid = keys.select("state_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(n_days).cast("bigint"))).alias("date_id"))
    daily = counted(reports.where(F.col("statecode").isNotNull() & F.col("dateannounced").isNotNull()))
    daily = daily.groupBy("statecode", "dateannounced").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed")
    )
    dates = calendar_keys(spark, start, end)
    matched = (
        daily.join(dates, daily["dateannounced"] == dates["calendar_date"], "inner")
        .join(keys, prefix_code(F.col("statecode")) == keys["state_code"], "inner")
        .groupBy("state_id", "date_id")
        .agg(F.sum("confirmed").alias("confirmed"))
    )
    filled = grid.join(matched, ["state_id", "date_id"], "left")
    return filled.select("state_id", "date_id", F.coalesce("confirmed", F.lit(0).cast("bigint")).alias("confirmed"))


def complete_state_date_grid_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return complete_state_date_grid(spark, _reports(spark, tables), read_table(spark, tables, "state_tracker"))


COMPLETE_STATE_DATE_GRID_SQL = f"""
WITH {COUNTED_CTE}, {CALENDAR_CTE}, {STATE_KEYS_CTE},
m AS (SELECT s.state_id, cal.date_id, {status_sum_sql("Hospitalized", "confirmed")}
      FROM counted JOIN calendar cal ON counted.dateannounced = cal.d
      JOIN state_keys s ON 'IN.' || counted.statecode = s.state_code GROUP BY s.state_id, cal.date_id)
SELECT s.state_id, cal.date_id, CAST(COALESCE(m.confirmed, 0) AS BIGINT) AS confirmed
FROM state_keys s CROSS JOIN calendar cal
LEFT JOIN m ON m.state_id = s.state_id AND m.date_id = cal.date_id
"""


# --- outcomes, transmission, demographics, sources ----------------------------------------

OUTCOME_DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd")


def days_to_outcome_by_state(reports: DataFrame) -> DataFrame:
    """Days from announcement to recovery or death per (statecode, status)."""
    change = text_to_date("statuschangedate", OUTCOME_DATE_FORMATS)
    closed = reports.where(
        F.col("currentstatus").isin(RECOVERED, DECEASED) & F.col("dateannounced").isNotNull()
    ).withColumn("days", F.datediff(change, F.col("dateannounced")))
    closed = closed.where(F.col("days").isNotNull())
    return closed.groupBy("statecode", "currentstatus").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def days_to_outcome_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return days_to_outcome_by_state(_reports(spark, tables))


_ASCII_TRIM_SQL = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

DAYS_TO_OUTCOME_BY_STATE_SQL = f"""
WITH c AS (
  SELECT statecode, currentstatus, dateannounced,
    COALESCE(TRY_STRPTIME({_ASCII_TRIM_SQL.format(c="statuschangedate")}, '%d/%m/%Y'),
             TRY_STRPTIME({_ASCII_TRIM_SQL.format(c="statuschangedate")}, '%Y-%m-%d'))::DATE AS changed
  FROM case_reports
  WHERE currentstatus IN ('Recovered', 'Deceased') AND dateannounced IS NOT NULL),
d AS (SELECT *, CAST(date_diff('day', dateannounced, changed) AS INTEGER) AS days FROM c WHERE changed IS NOT NULL)
SELECT statecode, currentstatus, CAST(COUNT(*) AS BIGINT) AS reports, AVG(days) AS avg_days,
  MIN(days) AS min_days, MAX(days) AS max_days
FROM d GROUP BY statecode, currentstatus
"""


def transmission_type_breakdown(reports: DataFrame) -> DataFrame:
    """Reports and confirmed cases per (statecode, typeoftransmission) as stored."""
    return counted(reports).groupBy("statecode", "typeoftransmission").agg(
        F.count(F.lit(1)).alias("reports"),
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed"),
    )


def transmission_type_breakdown_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return transmission_type_breakdown(_reports(spark, tables))


TRANSMISSION_TYPE_BREAKDOWN_SQL = f"""
WITH {COUNTED_CTE}
SELECT statecode, typeoftransmission, CAST(COUNT(*) AS BIGINT) AS reports, {status_sum_sql("Hospitalized", "confirmed")}
FROM counted GROUP BY statecode, typeoftransmission
"""


def gender_group(c) -> F.Column:
    """M or F after trimming and upper-casing; U for anything else, NULL included."""
    g = F.upper(ascii_trim(c))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit("U"))


def age_band(c) -> F.Column:
    """Ten-year band of a plain non-negative age in years (integer or decimal); else NULL."""
    t = ascii_trim(c)
    years = F.when(t.rlike(r"^([0-9]+([.][0-9]*)?|[.][0-9]+)\z"), F.concat(F.lit("0"), F.substring_index(t, ".", 1)))
    return (F.floor(years.try_cast("decimal(38,0)") / 10) * 10).try_cast("int")


def demographics_by_state(reports: DataFrame) -> DataFrame:
    """Reports and confirmed cases per (statecode, gender, ten-year age band)."""
    keyed = counted(reports).select(
        "statecode",
        gender_group("gender").alias("gender"),
        age_band("agebracket").alias("age_band"),
        "currentstatus",
        "count",
    )
    return keyed.groupBy("statecode", "gender", "age_band").agg(
        F.count(F.lit(1)).alias("reports"),
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed"),
    )


def demographics_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return demographics_by_state(_reports(spark, tables))


DEMOGRAPHICS_BY_STATE_SQL = f"""
WITH {COUNTED_CTE},
k AS (SELECT statecode,
        CASE WHEN upper({_ASCII_TRIM_SQL.format(c="gender")}) IN ('M', 'F') THEN upper({_ASCII_TRIM_SQL.format(c="gender")}) ELSE 'U' END AS gender,
        CASE WHEN regexp_matches({_ASCII_TRIM_SQL.format(c="agebracket")}, '^([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN CAST(floor(CAST({_ASCII_TRIM_SQL.format(c="agebracket")} AS DECIMAL(38,6)) / 10) * 10 AS INTEGER) END AS age_band,
        currentstatus, cnt FROM counted)
SELECT statecode, gender, age_band, CAST(COUNT(*) AS BIGINT) AS reports, {status_sum_sql("Hospitalized", "confirmed")}
FROM k GROUP BY statecode, gender, age_band
"""


def source_host(c) -> F.Column:
    """Lower-cased text between the first '://' and the next '/'; NULL without '://'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(c, "://") > 0, F.lower(F.regexp_extract(c, r"://([^/]*)", 1)))


def reports_by_source_host(reports: DataFrame) -> DataFrame:
    """Reports and distinct state codes citing each host of the first source URL."""
    return reports.groupBy(source_host("source_1").alias("host")).agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("statecode").alias("states")
    )


def reports_by_source_host_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return reports_by_source_host(_reports(spark, tables))


REPORTS_BY_SOURCE_HOST_SQL = """
SELECT CASE WHEN strpos(source_1, '://') > 0 THEN lower(regexp_extract(source_1, '://([^/]*)', 1)) END AS host,
  CAST(COUNT(*) AS BIGINT) AS reports, CAST(COUNT(DISTINCT statecode) AS BIGINT) AS states
FROM case_reports GROUP BY 1
"""


# --- approximate views ----------------------------------------------------------------------

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; rank error at most 1/accuracy of the values.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_state(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patient numbers (HyperLogLog++) and exact report count per state."""
    known = reports.where(F.col("statecode").isNotNull() & F.col("patientnumber").isNotNull())
    return known.groupBy("statecode").agg(
        F.approx_count_distinct("patientnumber", rsd).alias("patients"), F.count(F.lit(1)).alias("reports")
    )


def approx_distinct_patients_by_state_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_patients_by_state(_reports(spark, tables))


def approx_daily_confirmed_quantiles(reports: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each state's daily confirmed cases."""
    known = counted(reports.where(F.col("dateannounced").isNotNull() & F.col("statecode").isNotNull()))
    daily = known.groupBy("statecode", "dateannounced").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed")
    )
    q = F.percentile_approx("confirmed", [0.5, 0.9], accuracy)
    per_state = daily.groupBy("statecode").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return per_state.select(
        "statecode", "days", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def approx_daily_confirmed_quantiles_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_confirmed_quantiles(_reports(spark, tables))


# --- spelling and patient history -------------------------------------------------------------

_ASCII_WS = " \t\n\r\f\v"


@F.pandas_udf(StringType())
def canonical_district(names: pd.Series) -> pd.Series:
    """Outer ASCII blanks removed, Unicode NFC, lower case: one key per spelling family."""

    def canon(s):
        if s is None:
            return None
        t = unicodedata.normalize("NFC", s.strip(_ASCII_WS)).lower()
        return unicodedata.normalize("NFC", t)

    return names.map(canon)


def district_spelling_variants(reports: DataFrame) -> DataFrame:
    """Districts stored under several spellings differing only in case, blanks or Unicode form.

    Rows are first collapsed to distinct (state, stored spelling) pairs with counts, so the
    Python normalization runs once per spelling, not once per report.
    """
    known = reports.where(F.col("statecode").isNotNull() & F.col("detecteddistrict").isNotNull())
    spellings = known.groupBy("statecode", "detecteddistrict").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("canonical", canonical_district("detecteddistrict")).where(F.col("canonical") != "")
    grouped = keyed.groupBy("statecode", "canonical").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("reports")
    )
    return grouped.where(F.col("spellings") > 1)


def district_spelling_variants_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return district_spelling_variants(_reports(spark, tables))


def patient_status_history(reports: DataFrame) -> DataFrame:
    """First and latest status, in entry order, of patients reported under several entry ids.

    A status is NULL when the rows of that entry id disagree (or all hold NULL).
    """
    known = reports.where(F.col("patientnumber").isNotNull())
    per_entry = known.groupBy("patientnumber", "entry_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("currentstatus").alias("n_status"),
        F.min("currentstatus").alias("lo"),
        F.max("currentstatus").alias("hi"),
    )
    agreed = F.when((F.col("n_status") == F.col("n")) & (F.col("lo") == F.col("hi")), F.col("lo"))
    per_entry = per_entry.withColumn("status", agreed)
    per_patient = per_entry.groupBy("patientnumber").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("entries"),
        F.min("entry_id").alias("first_entry_id"),
        F.max("entry_id").alias("last_entry_id"),
        F.min_by("status", "entry_id").alias("first_status"),
        F.max_by("status", "entry_id").alias("last_status"),
    )
    return per_patient.where(F.col("entries") > 1).select(
        "patientnumber", "rows", "first_entry_id", "last_entry_id", "first_status", "last_status"
    )


def patient_status_history_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return patient_status_history(_reports(spark, tables))


PATIENT_STATUS_HISTORY_SQL = """
WITH e AS (SELECT patientnumber, entry_id, COUNT(*) AS n, COUNT(currentstatus) AS n_status,
             MIN(currentstatus) AS lo, MAX(currentstatus) AS hi
           FROM case_reports WHERE patientnumber IS NOT NULL GROUP BY patientnumber, entry_id),
s AS (SELECT *, CASE WHEN n_status = n AND lo = hi THEN lo END AS status FROM e),
p AS (SELECT patientnumber, SUM(n) AS rows, COUNT(*) AS entries, MIN(entry_id) AS first_entry_id,
        MAX(entry_id) AS last_entry_id FROM s GROUP BY patientnumber)
SELECT p.patientnumber, CAST(p.rows AS BIGINT) AS rows, p.first_entry_id, p.last_entry_id,
  f.status AS first_status, l.status AS last_status
FROM p JOIN s f ON f.patientnumber = p.patientnumber AND f.entry_id = p.first_entry_id
JOIN s l ON l.patientnumber = p.patientnumber AND l.entry_id = p.last_entry_id
WHERE p.entries > 1
"""
