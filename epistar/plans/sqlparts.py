"""Shared pieces of the DuckDB statements that state what the reports return.

Each report module keeps, beside its code, one SQL constant per report, named for what it
computes; the tests run those statements in DuckDB over the same tables and compare. These
fragments spell the lenient count and the calendar the same way everywhere.
"""

# The lenient count: outer ASCII white space, optional sign, digits, optional dropped fraction.
COUNT_SQL = (
    "TRY_CAST(NULLIF(regexp_extract(numcases, "
    "'^[ \\t\\n\\r\\f\\x0B]*([+-]?[0-9]+)([.][0-9]*)?[ \\t\\n\\r\\f\\x0B]*$', 1), '') AS INTEGER)"
)

# Case reports with the parsed count as ``cnt``.
COUNTED_CTE = f"counted AS (SELECT *, {COUNT_SQL} AS cnt FROM case_reports)"

# The default calendar, 2020-01-01 to 2021-11-29, with date_id from 1.
CALENDAR_CTE = (
    "calendar AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id, CAST(d AS DATE) AS d "
    "FROM range(DATE '2020-01-01', DATE '2021-11-30', INTERVAL 1 DAY) AS t(d))"
)

# State keys: distinct tracker codes numbered from 1 in binary order.
STATE_KEYS_CTE = (
    "state_keys AS (SELECT state_code, CAST(row_number() OVER (ORDER BY state_code) AS INTEGER) AS state_id "
    "FROM (SELECT DISTINCT state_code FROM state_tracker WHERE state_code IS NOT NULL))"
)


def status_sum_sql(status: str, alias: str) -> str:
    """Sum of counts of one status, NULL counts ignored, 0 when none contribute."""
    return f"CAST(COALESCE(SUM(CASE WHEN currentstatus = '{status}' THEN cnt END), 0) AS BIGINT) AS {alias}"


OUTCOME_SUMS_SQL = ", ".join(
    [
        status_sum_sql("Hospitalized", "confirmed"),
        status_sum_sql("Deceased", "deceased"),
        status_sum_sql("Recovered", "recovered"),
    ]
)
