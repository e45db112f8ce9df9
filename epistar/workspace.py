"""Where jobs keep their zones, checkpoints and catalog databases.

On a cluster every job must write to storage all executors share. The session names that
place in ``spark.checkpoint.dir``; it is read from the session and used for the raw,
staging and mart zones as well as for lineage checkpoints. Only when the session names no
checkpoint folder does the workspace fall back to the session's warehouse folder
(``spark.sql.warehouse.dir``), which is the other shared location a cluster configures,
and register a checkpoint folder beneath it.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from epistar.schemas import REPORT_SCHEMA

_WORKSPACE_FOLDER = "epistar"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one under the warehouse if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), _WORKSPACE_FOLDER, "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()`` (a lost executor recomputes from this table, not
    from the start) while giving later joins a fresh relation, so one result can be
    joined with itself or with other materialized results freely.
    """
    spark = df.sparkSession
    path = _join(checkpoint_dir(spark), "tables", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


class Rounds:
    """Results of an iteration, each written over the one before the last.

    A round may read the result of the previous one, so two folders are enough however many
    rounds there are.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.done = spark, 0
        self.base = _join(checkpoint_dir(spark), "tables", f"{label}-{uuid.uuid4().hex}")

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}-{self.done % 2}"
        df.write.mode("overwrite").parquet(path)
        self.done += 1
        return self.spark.read.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which this library keeps its zones."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return _join(configured, _WORKSPACE_FOLDER)
    checkpoint_dir(spark)
    return _join(spark.conf.get("spark.sql.warehouse.dir"), _WORKSPACE_FOLDER)


def run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder, so reruns replace earlier output."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", job)
    return _join(shared_root(spark), "runs", f"{safe}_{tag}")


def table_path(data_dir: str, name: str) -> str:
    return _join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    if name == "case_reports":
        return spark.read.schema(REPORT_SCHEMA).parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))
