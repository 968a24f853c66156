"""Calibration: churn probabilities that match how many customers really churn.

A model's probability ranks customers well, but 0.7 need not mean that seven in ten churn.
Isotonic regression learns, from customers that the predicting model never saw, which share
churned at each probability. It never reverses the order of two customers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numeric import clip
from churnwise.functions.tiers import risk_tier
from churnwise.operators.sampling import FOLDS, stratified_folds
from churnwise.plans.training import KEY, predictions, spread
from churnwise.session import stored

# Probabilities are counted in steps of 1 / 10,000, so the fit's size doesn't grow with the customers.
DIGITS = 4


def out_of_fold(candidate: Pipeline, train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``label`` and ``probability`` of every row, each predicted by a model fitted without its fold."""
    folded = stored(stratified_folds(train, "label"), "folds")
    rows = folded.count()
    found = None
    for fold in range(folds):
        model = candidate.fit(spread(folded.where(F.col("fold") != fold).drop("fold"), rows))
        part = predictions(model, folded.where(F.col("fold") == fold)).select("label", "probability")
        found = part if found is None else found.unionByName(part)
    return found


def fit_calibration(predicted: DataFrame) -> IsotonicRegressionModel:
    """The churned share at each probability, from rows with ``label`` and ``probability``."""
    steps = predicted.groupBy(F.round("probability", DIGITS).alias("probability")).agg(
        F.avg("label").alias("share"), F.count("*").cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="rows",
                              predictionCol="calibrated").fit(steps)


def calibrated(model: PipelineModel, calibration: IsotonicRegressionModel, df: DataFrame) -> DataFrame:
    """Each customer's raw and calibrated probability and the risk tier of the latter."""
    scored = calibration.transform(predictions(model, df))
    return scored.select(KEY, F.col("label").cast("int").alias("churned"), F.col("probability").alias("raw_probability"),
                         clip(F.col("calibrated"), 0.0, 1.0).alias("probability")) \
        .withColumn("risk_tier", risk_tier(F.col("probability")))
