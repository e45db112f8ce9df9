"""epistar: a PySpark star-schema mart for public-health case reports.

Case reports are extracted from an operational store into a raw zone, conformed, and
aggregated into a daily case fact keyed to a date dimension and a state dimension.
Everything runs on Spark's DataFrame, SQL and Structured Streaming APIs:

- ``epistar.functions``  column expressions (lenient counts, prefixed codes, date text)
- ``epistar.operators``  DataFrame-to-DataFrame transforms (mappings, status totals,
  dimension lookups, surrogate keys, calendar, transmission graph, SQL over frames)
- ``epistar.sources`` / ``epistar.sinks``  readers and writers for CSV, Parquet,
  catalog tables and JDBC
- ``epistar.plans``  jobs that build the mart, plus reports and audits over it
- ``epistar.streaming``  incremental loading and streaming totals
"""

__version__ = "0.1.0"
