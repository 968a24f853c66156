"""Batch scoring of requests and customers, risk tiers and retention decisions.

Scoring is a projection through the saved pipeline: no shuffle beyond the
one that keeps each request's first arrival. Inputs that fail validation or
are missing keep NULL outputs instead of failing the job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import clip, log1p, sigmoid
from churnwise.functions.payload import with_parsed_payload
from churnwise.functions.tiers import (TIER_ACTIONS, TIER_ORDER, class_action, percent_text,
                                       risk_tier, tier_action)
from churnwise.operators.ordering import first_per_key, sequential_index
from churnwise.plans.training import model_features
from churnwise.schemas import MODEL_FEATURES

HIGH_RISK_ABOVE = 0.7


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest arrival (retries are later copies)."""
    return first_per_key(requests, ["request_id"],
                         ["received_at", *[c for c in requests.columns
                                           if c not in ("request_id", "received_at")]])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Each request with ``reason`` (NULL if accepted), its typed values and the payload as ``raw_payload``."""
    return with_parsed_payload(requests.withColumn("raw_payload", F.col("payload")))


def validated_rows(parsed: DataFrame) -> DataFrame:
    """Per stored row: request_id, received_at, reason (NULL if accepted) and
    the five typed values (NULL if rejected); total_orders is the raw count."""
    return parsed.select("request_id", "received_at", "reason", *MODEL_FEATURES)


def validate_scoring_rows(requests: DataFrame) -> DataFrame:
    """:func:`validated_rows` of requests as they arrived."""
    return validated_rows(parse_requests(requests))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected rows with reason and the raw request) of parsed requests."""
    accepted = parsed.where(F.col("reason").isNull()).select("request_id", "received_at", *MODEL_FEATURES)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "reason", F.col("raw_payload").alias("payload"))
    return accepted, rejected


def split_scoring_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected rows with reason and the raw request)."""
    return split_parsed(parse_requests(requests))


def align_scoring_features(accepted: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Model-scale inputs in the model's column order: order count as ln(1 + x)."""
    order = features or MODEL_FEATURES
    scaled = accepted.withColumn("total_orders", log1p(F.col("total_orders")))
    keys = [c for c in ("request_id", "received_at", "customer_id") if c in accepted.columns]
    return scaled.select(*keys, *order)


def resolve_probability(probability=None, margin=None, klass=None):
    """The first available of a probability, the sigmoid of a margin, or the class, in [0, 1]."""
    options = []
    if probability is not None:
        options.append(probability.cast("double"))
    if margin is not None:
        options.append(sigmoid(margin.cast("double")))
    if klass is not None:
        options.append(klass.cast("double"))
    return clip(F.coalesce(*options), lower=0.0, upper=1.0)


def score_with_model(df: DataFrame, model: PipelineModel, keys: list[str]) -> DataFrame:
    """Add churn_risk, probability and risk_tier; rows with a NULL input keep NULLs.

    NULL inputs are replaced by 0 only to pass through the model, and their
    outputs are masked afterwards, so there is a single pass and no union.
    """
    features = model_features(model)
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    prepared = df.withColumn("__complete", complete)
    for c in features:
        dtype = dict(df.dtypes)[c]
        zero = F.lit(False) if dtype == "boolean" else F.lit(0).cast(dtype)
        prepared = prepared.withColumn(c, F.coalesce(F.col(c), zero))
    scored = model.transform(prepared)
    p = vector_to_array(F.col("probability"))[1]
    ok = F.col("__complete")
    return scored.select(
        *keys,
        F.when(ok, F.col("prediction").cast("int")).alias("churn_risk"),
        F.when(ok, clip(p, 0.0, 1.0)).alias("probability"),
    ).withColumn("risk_tier", risk_tier(F.col("probability")))


def score_requests_batch(requests: DataFrame, model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """(scores per distinct request_id, rejected requests with reason)."""
    first = first_arrivals(requests)
    parsed = with_parsed_payload(first.withColumn("raw_payload", F.col("payload")))
    aligned = parsed.withColumn("total_orders", log1p(F.col("total_orders")))
    scored = score_with_model(aligned.select("request_id", "reason", "raw_payload", "received_at",
                                             *MODEL_FEATURES), model,
                              ["request_id", "reason", "raw_payload", "received_at"])
    accepted = F.col("reason").isNull()
    out = scored.select(
        "request_id", accepted.alias("accepted"), "reason",
        F.when(accepted, F.col("churn_risk")).alias("churn_risk"),
        F.when(accepted, F.col("probability")).alias("probability"),
        F.when(accepted, F.col("risk_tier")).alias("risk_tier"))
    rejects = scored.where(~accepted).select("request_id", "received_at", "reason",
                                             F.col("raw_payload").alias("payload"))
    return out, rejects


def prediction_log(requests: DataFrame) -> DataFrame:
    """Model-scale inputs of every accepted request, once per request_id."""
    accepted, _ = split_scoring_rows(first_arrivals(requests))
    return align_scoring_features(accepted).select("request_id", "received_at", *MODEL_FEATURES)


def score_customers(transformed: DataFrame, model: PipelineModel) -> DataFrame:
    """churn_risk, probability and risk_tier per customer from model-input rows."""
    aligned = align_scoring_features(transformed.select("customer_id", *MODEL_FEATURES))
    return score_with_model(aligned, model, ["customer_id"])


def score_prepared(prepared: DataFrame, model: PipelineModel) -> DataFrame:
    """Prepared model inputs as they are, with churn_risk and probability beside them."""
    rows = prepared.withColumn("inputs", F.struct(*prepared.columns))
    return score_with_model(rows, model, ["inputs"]).select("inputs.*", "churn_risk", "probability",
                                                            "risk_tier")


def with_tier_actions(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_tier", risk_tier(F.col("probability"))) \
        .withColumn("action", tier_action(F.col("risk_tier")))


def risk_tier_report(scored: DataFrame) -> DataFrame:
    """Customers, share and action per tier; every tier present, shares sum to 1."""
    spark = scored.sparkSession
    tiers = spark.createDataFrame([(i, t, TIER_ACTIONS[t]) for i, t in enumerate(TIER_ORDER)],
                                  "pos int, risk_tier string, action string")
    counts = scored.where(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customers"))
    whole = Window.partitionBy(F.lit(0))  # three rows
    joined = tiers.join(counts, "risk_tier", "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long"))
    total = F.sum("customers").over(whole)
    return joined.select("risk_tier", "customers",
                         F.coalesce(F.try_divide(F.col("customers").cast("double"), total),
                                    F.lit(0.0)).alias("share"),
                         "action", "pos").orderBy("pos").drop("pos")


def retention_actions(scored: DataFrame) -> DataFrame:
    """Two-way decision by predicted class, with the probability as percentage text."""
    return scored.where(F.col("churn_risk").isNotNull()).select(
        "customer_id", "churn_risk", class_action(F.col("churn_risk")).alias("action"),
        percent_text(F.col("probability")).alias("probability_text"))


def retention_campaign_list(scored: DataFrame, customers: DataFrame,
                            threshold: float = HIGH_RISK_ABOVE) -> DataFrame:
    """High-risk customers ranked by probability (ties by id), ranks 1..n.

    The global rank is a distributed sorted index, not a single-partition
    window.
    """
    high = scored.where(F.col("probability") > F.lit(threshold)).select("customer_id", "probability")
    ranked = sequential_index(high.withColumn("__neg", -F.col("probability")),
                              ["__neg", "customer_id"], "__i")
    country = customers.select("customer_id", "country").dropDuplicates(["customer_id"])
    return (ranked.join(country, "customer_id", "left")
            .select("customer_id", "probability", "country",
                    (F.col("__i") + 1).cast("int").alias("campaign_rank")))
