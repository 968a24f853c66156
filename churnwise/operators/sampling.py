"""Repeatable row caps, samples, splits and folds.

Every random choice is a seeded hash of the row key, so it depends only on
the seed and the key, never on partitioning, row order or the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_uniform
from churnwise.operators.ordering import sequential_index_by_group
from churnwise.operators.quantiles import values_at_ranks

SPLIT_SEED = 42
TEST_SHARE = 0.2
FOLDS = 3
HASH_STEPS = 1000  # groups of rows per label that are numbered apart


def limit_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order``, NULLs first (all if fewer).

    The n-th smallest value of the first order column is found with a
    distributed rank over that column alone. Rows beyond it are filtered out
    where they are, so the task that takes the first n receives about n rows
    however many partitions there are; rows equal to that value also reach it.
    Text has no such rank, so there each partition sends its first n rows.
    """
    lead = F.col(order[0])
    if dict(df.dtypes)[order[0]] in ("string", "binary", "boolean"):
        return df.orderBy(*order).limit(n)
    values = df.select(F.lit(0).alias("c"), lead.alias("v")).where(F.col("v").isNotNull())
    _, found = values_at_ranks(values, lambda rows: [n - 1] if 0 < n <= rows else [])
    if found:
        df = df.where(lead.isNull() | (lead <= F.lit(found[0, n - 1])))
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int, key: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, equal chance per row.

    Rows are ranked by a seeded hash of the key (ties broken by the key) and
    the n smallest are kept: the same seed and input give the same rows on
    any layout, another seed another sample.
    """
    u = seeded_uniform(seed, F.col(key), salt="sample:")
    return limit_rows(df.withColumn("__u", u), n, ["__u", key]).drop("__u")


def test_membership(key: str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """True for rows of the test side: a seeded uniform of the key below ``test_share``."""
    return seeded_uniform(seed, F.col(key), salt="split:") < F.lit(test_share)


def train_test_split(df: DataFrame, key: str = "customer_id", seed: int = SPLIT_SEED,
                     test_share: float = TEST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Shuffled, unstratified split into (train, test) by a seeded key hash."""
    flag = test_membership(key, seed, test_share)
    return df.where(~flag), df.where(flag)


def split_assignment(df: DataFrame, key: str = "customer_id", seed: int = SPLIT_SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    return df.select(key, test_membership(key, seed, test_share).alias("in_test"))


def stratified_folds(df: DataFrame, label: str, key: str = "customer_id",
                     folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..folds−1 with class-balanced fold sizes.

    Rows are put in one total order (label, seeded hash, key) and numbered
    by a distributed sorted index; consecutive numbers cycle through the
    folds, so within each label the fold sizes differ by at most one.
    Hashes are spread evenly, so equal steps of them hold about equal numbers of rows.
    """
    u = seeded_uniform(seed, F.col(key), salt="fold:")
    step = F.floor(F.col("__u") * HASH_STEPS)
    indexed = sequential_index_by_group(df.withColumn("__u", u), [label, step], [label, "__u", key], "__i")
    return indexed.withColumn("fold", F.pmod(F.col("__i"), F.lit(folds)).cast("int")) \
        .drop("__u", "__i")
