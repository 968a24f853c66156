"""Which features a fitted model relies on, by shuffling one at a time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_uniform
from churnwise.operators.ordering import sequential_index
from churnwise.plans.training import KEY, SEED, model_features, predictions
from churnwise.session import stored

SHUFFLES = 5


def churn_drivers(model: PipelineModel, test: DataFrame, shuffles: int = SHUFFLES, seed: int = SEED) -> DataFrame:
    """Per feature: accuracy on ``test``, accuracy with that feature shuffled, and the difference.

    In a shuffle each customer gets the value of another one, chosen by a seeded hash of the
    keys, so every value is used as often as before and reruns agree. All shuffles are made by
    one distributed sort, and all kinds of shuffled rows are scored in one pass.
    """
    features = model_features(model)
    rows = stored(test.select(KEY, "label", *features), "test_rows")
    n = rows.count()
    numbers = F.explode(F.sequence(F.lit(0), F.lit(shuffles)))
    # Number 0 keeps the customers in order; the others put them in a random one.
    drawn = rows.select(numbers.alias("shuffle"), *rows.columns).withColumn(
        "at", F.when(F.col("shuffle") > 0, seeded_uniform(seed, F.concat_ws(":", "shuffle", KEY), salt="shuffle:")))
    placed = stored(sequential_index(drawn, ["shuffle", "at", KEY], "place")
                    .withColumn("place", F.col("place") % max(n, 1)), "shuffles")
    others = placed.where("shuffle > 0").select("place", "shuffle", F.struct(*features).alias("other"))
    pairs = placed.where("shuffle = 0").drop("shuffle", "at").join(others, "place")
    versions = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), *[F.col(f"other.{c}" if c == name else c).alias(c) for c in features])
        for name in features]))
    shuffled = pairs.select("label", versions.alias("row")).select("label", "row.*")

    def correct(df: DataFrame) -> DataFrame:
        # Equal rows get equal predictions, so each kind is scored once.
        kinds = df.groupBy("feature", "label", *features).agg(F.count("*").alias("rows"))
        scored = predictions(model, kinds.withColumn("kind", F.struct("feature", "rows")), "kind")
        right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("kind.rows")).otherwise(0))
        return scored.groupBy(F.col("kind.feature").alias("feature")).agg(F.try_divide(right, F.sum("kind.rows")).alias("accuracy"))

    whole = correct(rows.withColumn("feature", F.lit("")))
    return (correct(shuffled).withColumnRenamed("accuracy", "shuffled_accuracy").crossJoin(F.broadcast(whole.select("accuracy")))
            .select("feature", "accuracy", "shuffled_accuracy", (F.col("accuracy") - F.col("shuffled_accuracy")).alias("importance")))
