"""Table layouts and the constants every job shares.

One ``StructType`` per table; file readers always receive a schema, never infer one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Case statuses the fact counts, matched exactly and case-sensitively.
CONFIRMED = "Hospitalized"
DECEASED = "Deceased"
RECOVERED = "Recovered"
# Statuses a well-formed report may carry.
VALID_STATUSES = ("Hospitalized", "Deceased", "Recovered", "Migrated_Other")

# Reports carry two-letter state codes; the state dimension stores them with this prefix.
STATE_CODE_PREFIX = "IN."

# The calendar the mart is keyed on by default: 2020-01-01 to 2021-11-29 (699 days).
CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2021, 11, 29)

# Case reports in the job layout: (name, type) in stored order.
REPORT_FIELDS = [
    ("entry_id", T.LongType()),
    ("statepatientnumber", T.StringType()),
    ("dateannounced", T.DateType()),
    ("agebracket", T.StringType()),
    ("gender", T.StringType()),
    ("detectedcity", T.StringType()),
    ("detecteddistrict", T.StringType()),
    ("detectedstate", T.StringType()),
    ("statecode", T.StringType()),
    ("numcases", T.StringType()),
    ("currentstatus", T.StringType()),
    ("contractedfromwhichpatient", T.StringType()),
    ("notes", T.StringType()),
    ("source_1", T.StringType()),
    ("source_2", T.StringType()),
    ("source_3", T.StringType()),
    ("nationality", T.StringType()),
    ("typeoftransmission", T.StringType()),
    ("statuschangedate", T.StringType()),
    ("patientnumber", T.StringType()),
]
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])

# Source-database (legacy) names and the job names they become; columns not listed
# keep their names. Order is the stored order of the database layout.
LEGACY_RENAMES = [
    ("state_patient_num", "statepatientnumber"),
    ("date_announced", "dateannounced"),
    ("age_bracket", "agebracket"),
    ("detected_city", "detectedcity"),
    ("detected_district", "detecteddistrict"),
    ("detected_state", "detectedstate"),
    ("state_code", "statecode"),
    ("num_cases", "numcases"),
    ("current_status", "currentstatus"),
    ("contacted_from", "contractedfromwhichpatient"),
    ("types_of_transmission", "typeoftransmission"),
    ("status_change_date", "statuschangedate"),
    ("patient_num", "patientnumber"),
]
# Date layouts the legacy export uses for date_announced.
LEGACY_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MMM-yyyy")

# The operational state list, all text, in extract order.
STATE_TEXT_COLUMNS = ["state_name", "state_code", "capital", "latitude", "longitude", "population"]
STATE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STATE_TEXT_COLUMNS])

COORDINATE_TYPE = "decimal(10,3)"

# The state dimension as loaded into the mart.
STATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.IntegerType(), True),
        T.StructField("state_name", T.StringType(), True),
        T.StructField("state_code", T.StringType(), True),
        T.StructField("capital", T.StringType(), True),
        T.StructField("latitude", T.DecimalType(10, 3), True),
        T.StructField("longitude", T.DecimalType(10, 3), True),
        T.StructField("population", T.StringType(), True),
    ]
)

# The date dimension; the staged calendar CSV uses the same order with date_id and year as int.
CALENDAR_COLUMNS = ["date_id", "full_date_time", "year", "month", "day", "weekend", "holiday"]
CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType(), True),
        T.StructField("full_date_time", T.StringType(), True),
        T.StructField("year", T.LongType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("weekend", T.BooleanType(), True),
        T.StructField("holiday", T.BooleanType(), True),
    ]
)
STAGED_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType(), True),
        T.StructField("full_date", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("weekend", T.BooleanType(), True),
        T.StructField("holiday", T.BooleanType(), True),
    ]
)

# The staged daily fact, one row per (date, state code, district) group.
STAGED_FACT_COLUMNS = [
    "date_id",
    "state_id",
    "detecteddistrict",
    "total_conf_cases",
    "total_death_cnt",
    "total_cured_cnt",
    "temp",
]
TOTAL_COLUMNS = ["total_conf_cases", "total_death_cnt", "total_cured_cnt"]
# Output total name -> status it sums.
FACT_MEASURES = {
    "total_conf_cases": CONFIRMED,
    "total_death_cnt": DECEASED,
    "total_cured_cnt": RECOVERED,
}

# The mart fact: district dropped, totals narrowed to int.
MART_FACT_COLUMNS = [
    "covid_trans_id",
    "state_id",
    "date_id",
    "total_conf_cases",
    "total_death_cnt",
    "total_cured_cnt",
    "temp",
]
