"""Weekly figures of live scoring requests for a monitoring dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numeric import log1p, nan_to_null
from churnwise.functions.payload import with_parsed_payload
from churnwise.operators.drift import (DEFAULT_BINS, DRIFT_THRESHOLD, SHARE_FLOOR, baseline_edges,
                                       bin_index)
from churnwise.plans.scoring import first_arrivals, score_with_model
from churnwise.schemas import MODEL_FEATURES


def weekly_monitoring_report(requests: DataFrame, model: PipelineModel, baseline: DataFrame,
                             bins: int = DEFAULT_BINS, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Per week from Monday: requests, rejections, predicted churners and drift of the order count.

    Retries count as their first arrival. Each week's accepted requests are
    compared with the same baseline and bins, so weeks do not affect each
    other; a week without accepted requests has no drift figures.
    """
    edges = baseline_edges(baseline, "total_orders", bins)
    nbins = max(len(edges) - 1, 0)
    value = nan_to_null(F.col("total_orders"))
    # At most ``bins`` rows.
    base = {r["bin"]: r["count"] for r in baseline.where(value.isNotNull())
            .groupBy(bin_index(value, edges).alias("bin")).count().collect()}
    rows = sum(base.values())

    parsed = with_parsed_payload(first_arrivals(requests)).withColumn(
        "total_orders", log1p(F.col("total_orders"))).withColumn("live", F.col("total_orders"))
    scored = score_with_model(parsed.select("received_at", "reason", "live", *MODEL_FEATURES), model,
                              ["received_at", "reason", "live"])
    day, accepted = F.col("received_at").cast("date"), F.col("reason").isNull()
    weekly = (scored.withColumn("week_start", F.date_sub(day, F.weekday(day)))
              .withColumn("bin", F.when(accepted, bin_index(F.col("live"), edges)))
              .groupBy("week_start").agg(
                  F.count(F.lit(1)).alias("requests"), F.count_if(~accepted).alias("rejected"),
                  F.count_if(accepted & (F.col("churn_risk") == 1)).alias("predicted_churners"),
                  *[F.count_if(F.col("bin") == i).alias(f"bin{i}") for i in range(nbins)]))
    terms = []
    for i in range(nbins):
        expected = F.lit(max(base.get(i, 0) / rows, SHARE_FLOOR))
        actual = F.greatest(F.try_divide(F.col(f"bin{i}"), F.col("requests") - F.col("rejected")),
                            F.lit(SHARE_FLOOR))
        terms.append((actual - expected) * F.log(actual / expected))
    psi = reduce(lambda a, b: a + b, terms, F.lit(0.0))
    return (weekly.withColumn("psi", F.when(F.col("requests") > F.col("rejected"), psi))
            .select("week_start", "requests", "rejected", "predicted_churners", "psi",
                    (F.col("psi") > F.lit(threshold)).alias("drift")))
