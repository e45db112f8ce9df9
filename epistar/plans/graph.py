"""Transmission reports over the tables folder: clusters, generations, spreaders and loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import ascii_trim
from epistar.operators.graph import (
    approx_reachable,
    chain_generations,
    connected_components,
    strongly_connected,
    top_sources,
    transmission_edges,
)
from epistar.workspace import read_table


def transmission_clusters(reports: DataFrame) -> DataFrame:
    """Each patient on an edge with its cluster (smallest member) and cluster size."""
    comps = connected_components(transmission_edges(reports))
    return comps.select(F.col("node").alias("patient"), "cluster", "size")


def transmission_clusters_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return transmission_clusters(read_table(spark, tables, "case_reports"))


def infection_chain_depth(reports: DataFrame) -> DataFrame:
    """Each patient on an edge with its generation (0 for patients without a known source)."""
    gens = chain_generations(transmission_edges(reports))
    return gens.select(F.col("node").alias("patient"), "generation")


def infection_chain_depth_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return infection_chain_depth(read_table(spark, tables, "case_reports"))


def top_spreaders(reports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` patients named as the source of the most other patients, ranked 1..k."""
    return top_sources(transmission_edges(reports), k)


def top_spreaders_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return top_spreaders(read_table(spark, tables, "case_reports"))


def infected_through_patient(reports: DataFrame) -> DataFrame:
    """About how many other people each source infected, directly or through others."""
    return approx_reachable(transmission_edges(reports)).toDF("patient", "infected")


def approx_infected_through_patient_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return infected_through_patient(read_table(spark, tables, "case_reports"))


def infection_loops(reports: DataFrame) -> DataFrame:
    """Patients who, by the reports, all infected one another: such records contradict each other."""
    return strongly_connected(transmission_edges(reports)).toDF("patient", "loop", "size")


def transmission_between_states(reports: DataFrame) -> DataFrame:
    """Infections by the source's and the patient's state, with the median days between their reports.

    A patient's state and date come from the rows with the smallest entry id: the first state
    code in binary order and the earliest date. Sources without rows have neither.
    """
    named = reports.where(F.col("patientnumber").isNotNull()).select(
        F.upper(ascii_trim("patientnumber")).alias("patient"), "entry_id", "statecode", "dateannounced"
    )
    by_row = named.groupBy("patient", "entry_id").agg(F.min("statecode").alias("state"), F.min("dateannounced").alias("date"))
    first = by_row.groupBy("patient").agg(F.min_by(F.struct("state", "date"), "entry_id").alias("first")).select("patient", "first.*")
    edges = (
        transmission_edges(reports)
        .join(first.toDF("src", "from_state", "from_date"), "src", "left")
        .join(first.toDF("dst", "to_state", "to_date"), "dst", "left")
    )
    return edges.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("infections"), F.median(F.datediff("to_date", "from_date")).alias("median_days")
    )


def transmission_between_states_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return transmission_between_states(read_table(spark, tables, "case_reports"))


_ASCII_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_EDGES_CTE = f"""
raw_pieces AS (SELECT upper(trim(patientnumber, {_ASCII_WS})) AS dst,
                 unnest(string_split(contractedfromwhichpatient, ',')) AS piece
               FROM case_reports WHERE patientnumber IS NOT NULL AND contractedfromwhichpatient IS NOT NULL),
pieces AS (SELECT dst, upper(trim(piece, {_ASCII_WS})) AS src FROM raw_pieces),
edges AS (SELECT DISTINCT src, dst FROM pieces WHERE regexp_matches(src, '^P[0-9]+$') AND src <> dst)"""

TOP_SPREADERS_SQL = f"""
WITH {_EDGES_CTE},
c AS (SELECT src AS patient, CAST(COUNT(*) AS BIGINT) AS infected FROM edges GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY infected DESC, patient ASC) AS INTEGER) AS rank, patient, infected
FROM c ORDER BY infected DESC, patient ASC LIMIT 20
"""

# A patient's first row gives state and date.
TRANSMISSION_BETWEEN_STATES_SQL = f"""
WITH {_EDGES_CTE},
n AS (SELECT upper(trim(patientnumber, {_ASCII_WS})) AS patient, entry_id, statecode, dateannounced
      FROM case_reports WHERE patientnumber IS NOT NULL),
f AS (SELECT patient, min(statecode) AS state, min(dateannounced) AS d FROM n
      WHERE (patient, entry_id) IN (SELECT (patient, min(entry_id)) FROM n GROUP BY patient) GROUP BY patient)
SELECT a.state AS from_state, b.state AS to_state, CAST(COUNT(*) AS BIGINT) AS infections,
  CAST(median(date_diff('day', a.d, b.d)) AS DOUBLE) AS median_days
FROM edges LEFT JOIN f a ON src = a.patient LEFT JOIN f b ON dst = b.patient GROUP BY a.state, b.state
"""
