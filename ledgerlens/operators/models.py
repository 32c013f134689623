"""Supervisory models trained with Spark ML on the monthly view.

Both models are distributed Spark ML estimators: features are built with
window functions per bank (bounded by the calendar), and training runs as
tree aggregations across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sheets import with_fractions
from ledgerlens.rules import CAR

FORECAST_FEATURES = (
    "car", "gap", "car_prev", "car_change", "car_avg3", "car_min3", "lcr_f", "npl_f", "lcr_missing", "npl_missing",
    "breach_now", "breach_share",
)


def forecast_features(monthly: DataFrame) -> DataFrame:
    """Per bank month: capital features from the bank's own history up to that month, and the label.

    The label is whether the next calendar month's capital ratio is below
    the 8% minimum (NULL when that month is missing or its ratio is NULL).
    """
    df = with_fractions(monthly).select("bank_id", "month", "car", "lcr", "npl")
    by_bank = Window.partitionBy("bank_id").orderBy("month")
    last3 = by_bank.rowsBetween(-2, Window.currentRow)
    history = by_bank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minimum = F.lit(CAR.limit_fraction)
    df = df.withColumns(
        {
            "_next_month": F.lead("month").over(by_bank),
            "_next_car": F.lead("car").over(by_bank),
            "car_prev": F.coalesce(F.lag("car").over(by_bank), F.col("car")),
            "car_avg3": F.avg("car").over(last3),
            "car_min3": F.min("car").over(last3),
            "breach_share": F.avg((F.col("car") < minimum).cast("double")).over(history),
        }
    )
    label = F.when(
        (F.col("_next_month") == F.add_months("month", 1)) & F.col("_next_car").isNotNull(),
        (F.col("_next_car") < minimum).cast("double"),
    )
    return df.where(F.col("car").isNotNull()).select(
        "bank_id",
        "month",
        "car",
        (F.col("car") - minimum).alias("gap"),
        F.coalesce("car_prev", "car").alias("car_prev"),
        (F.col("car") - F.coalesce("car_prev", "car")).alias("car_change"),
        F.coalesce("car_avg3", "car").alias("car_avg3"),
        F.coalesce("car_min3", "car").alias("car_min3"),
        F.coalesce("lcr", F.lit(0.0)).alias("lcr_f"),
        F.coalesce("npl", F.lit(0.0)).alias("npl_f"),
        F.col("lcr").isNull().cast("double").alias("lcr_missing"),
        F.col("npl").isNull().cast("double").alias("npl_missing"),
        (F.col("car") < minimum).cast("double").alias("breach_now"),
        F.coalesce("breach_share", F.lit(0.0)).alias("breach_share"),
        label.alias("label"),
    )


def breach_forecast(
    monthly: DataFrame,
    train_until: dt.date = dt.date(2022, 12, 1),
    score_from: dt.date = dt.date(2023, 1, 1),
    score_until: dt.date = dt.date(2024, 11, 1),
) -> DataFrame:
    """Probability that each bank breaches the 8% capital minimum in the following month.

    A logistic regression is fitted on months up to ``train_until`` that have
    a label and scores every month with a capital ratio between
    ``score_from`` and ``score_until``.
    """
    feats = forecast_features(monthly)
    train = feats.where((F.col("month") <= F.lit(train_until)) & F.col("label").isNotNull())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    ).fit(train)
    *scaling, regression = model.stages
    scored = PipelineModel(scaling).transform(
        feats.where((F.col("month") >= F.lit(score_from)) & (F.col("month") <= F.lit(score_until)))
    )
    # The regression's own transform sends its training summary to the tasks, and with it the session,
    # which cannot travel once an Observation has been used in it.
    weights = F.array(*map(F.lit, regression.coefficients.toArray().tolist()))
    weighted = F.zip_with(vector_to_array("features"), weights, lambda x, weight: x * weight)
    log_odds = F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x) + F.lit(regression.intercept)
    return scored.select("bank_id", "month", (1 / (1 + F.exp(-log_odds))).alias("probability"))


def bank_profile_clusters(monthly: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Group banks into ``k`` risk profiles by their average ratios and capital volatility.

    Features per bank: mean CAR, LCR and NPL, the standard deviation of CAR
    and the share of months below the CAR minimum; they are standardised and
    clustered with k-means.
    """
    df = with_fractions(monthly)
    per_bank = df.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("car").alias("car_mean"),
        F.stddev_samp("car").alias("car_sd"),
        F.avg("lcr").alias("lcr_mean"),
        F.avg("npl").alias("npl_mean"),
        F.avg((F.col("car") < F.lit(CAR.limit_fraction)).cast("double")).alias("breach_share"),
    )
    cols = ["car_mean", "car_sd", "lcr_mean", "npl_mean", "breach_share"]
    filled = per_bank.fillna(0.0, subset=cols)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="profile", k=k, seed=seed),
        ]
    ).fit(filled)
    return model.transform(filled).select("bank_id", "profile", "months", *cols)
