"""Classification metrics over a predictions table (label and prediction columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy (NULL without rows) and the majority-label share."""
    per_label = pred.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction) == F.col(label)).alias("c"))
    return per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("correct"),
        F.try_divide(F.sum("c").cast("double"), F.sum("n")).alias("accuracy"),
        F.try_divide(F.max("n").cast("double"), F.sum("n")).alias("majority_rate"))


def recall_report(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                  positive=1, rows: str | None = None) -> DataFrame:
    """One row: confusion counts with ``positive`` as the positive class, and recall.

    Each row of ``pred`` stands for as many as its column ``rows`` says, else for one.
    """
    def count(which):
        return F.coalesce(F.sum(F.when(which, F.col(rows) if rows else F.lit(1))), F.lit(0))

    y, p = F.col(label) == F.lit(positive), F.col(prediction) == F.lit(positive)
    counts = pred.agg(
        count(y & p).alias("tp"), count(y & ~p).alias("fn"),
        count(~y & p).alias("fp"), count(~y & ~p).alias("tn"))
    return counts.select(*[F.col(c).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")],
                         F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
                         .alias("recall"))
