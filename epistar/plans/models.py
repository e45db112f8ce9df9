"""Models over the case reports: a confirmed-case forecast and an outcome classifier.

The forecast is computed entirely with Spark aggregates: per state, a linear trend is fitted
by ``regr_slope`` over the trailing weeks (days without reports count as 0) and added to
the mean of the last week. The classifier is Spark ML logistic regression, trained with
distributed optimization; rows are assigned to training or held-out evaluation by a hash
of their entry id, so the split is the same on every run and every partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import ascii_trim, lenient_int
from epistar.operators.aggregates import status_sum
from epistar.plans.reports import gender_group
from epistar.schemas import CONFIRMED, DECEASED, RECOVERED
from epistar.workspace import read_table

HORIZON_DAYS = 14
TREND_DAYS = 28
LEVEL_DAYS = 7


def last_full_day(reports: DataFrame) -> dt.date | None:
    """The last day with at least a fifth of the median day's reports.

    A few reports carry wrong years; such days do not count as the end of reporting.
    """
    days = reports.where(F.col("dateannounced").isNotNull()).groupBy("dateannounced").agg(F.count(F.lit(1)).alias("n"))
    usual = days.agg(F.median("n").alias("usual"))
    return days.join(F.broadcast(usual), F.col("n") * 5 >= F.col("usual")).agg(F.max("dateannounced")).first()[0]


def forecast_state_confirmed(
    reports: DataFrame,
    horizon: int = HORIZON_DAYS,
    origin: dt.date | None = None,
    trend_days: int = TREND_DAYS,
    level_days: int = LEVEL_DAYS,
) -> DataFrame:
    """Forecast each state's daily confirmed cases for the ``horizon`` days after ``origin``.

    ``origin`` is the same for all states, by default the last full day of reports. The
    forecast for day h is max(0, level + slope * (h + (level_days-1)/2)), with level the mean
    of the last ``level_days`` days and slope the least-squares trend of the last
    ``trend_days`` days; days without reports count as 0.
    """
    known = reports.where(F.col("statecode").isNotNull()).withColumn("count", lenient_int("numcases"))
    daily = known.groupBy("statecode", "dateannounced").agg(
        status_sum("currentstatus", "count", CONFIRMED).alias("confirmed")
    )
    last = known.select("statecode").distinct().withColumn("last_date", F.lit(origin or last_full_day(reports)).cast("date"))
    window = last.select(
        "statecode",
        "last_date",
        F.explode(F.sequence(F.date_sub("last_date", trend_days - 1), F.col("last_date"))).alias("day"),
    )
    filled = window.join(
        daily.withColumnRenamed("dateannounced", "day"), ["statecode", "day"], "left"
    ).select(
        "statecode",
        "last_date",
        F.datediff("day", "last_date").cast("double").alias("x"),
        F.coalesce("confirmed", F.lit(0)).cast("double").alias("y"),
    )
    fit = filled.groupBy("statecode", "last_date").agg(
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.avg(F.when(F.col("x") > -level_days, F.col("y"))).alias("level"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    centre = (level_days - 1) / 2.0
    value = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (F.col("horizon") + F.lit(centre)))
    return ahead.select(
        "statecode",
        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        value.alias("forecast"),
        "last_date",
        "level",
        "slope",
    )


def forecast_state_confirmed_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_state_confirmed(read_table(spark, tables, "case_reports"))


# Share of closed cases, by entry-id hash, used for training; the rest is held out.
TRAIN_SHARE = 0.8


def _category(c) -> F.Column:
    """A category label for the model; NULL and empty text become 'unknown'."""
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def outcome_features(reports: DataFrame) -> DataFrame:
    """Closed cases (exactly Deceased or Recovered) with label and model inputs."""
    closed = reports.where(F.col("currentstatus").isin(DECEASED, RECOVERED))
    age_text = ascii_trim("agebracket")
    age = F.when(age_text.rlike(r"^([0-9]+([.][0-9]*)?|[.][0-9]+)\z"), age_text.try_cast("double"))
    bucket = F.pmod(F.xxhash64("entry_id"), F.lit(1000)) / 1000.0
    return closed.select(
        "entry_id",
        F.when(bucket < TRAIN_SHARE, "train").otherwise("test").alias("split"),
        "currentstatus",
        (F.col("currentstatus") == DECEASED).cast("double").alias("label"),
        F.coalesce(age, F.lit(0.0)).alias("age"),
        age.isNull().cast("double").alias("age_missing"),
        gender_group("gender").alias("gender"),
        _category(F.col("statecode")).alias("state"),
        _category(F.lower(ascii_trim("typeoftransmission"))).alias("transmission"),
    )


def outcome_pipeline() -> Pipeline:
    cats = ["gender", "state", "transmission"]
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encode = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats])
    assemble = VectorAssembler(inputCols=["age", "age_missing"] + [f"{c}_oh" for c in cats], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*index, encode, assemble, model])


def predict_report_outcome(reports: DataFrame) -> DataFrame:
    """Train on the training share of closed cases and score every closed case.

    Columns: entry_id, split (train or test), actual and predicted outcome, p_deceased.
    """
    data = outcome_features(reports)
    model = outcome_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        "entry_id",
        "split",
        F.col("currentstatus").alias("actual"),
        F.when(F.col("prediction") == 1.0, F.lit(DECEASED)).otherwise(F.lit(RECOVERED)).alias("predicted"),
        p.alias("p_deceased"),
    )


def predict_report_outcome_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    return predict_report_outcome(read_table(spark, tables, "case_reports"))
