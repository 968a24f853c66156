"""Order-dependent building blocks that stay distributed.

``first_per_key`` keeps one row per key through an aggregation, so Spark
combines map-side and a key holding a large share of the rows never lands in
one task. ``sequential_index`` numbers rows 0..n-1 in a total order with a
range-partitioned sort and per-partition offsets, the distributed equivalent
of a global ``row_number()`` that would otherwise pull every row into a
single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import checkpoint_dir, stored


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per ``keys``: the first row in ascending ``order``, NULLs first.

    Implemented as ``min(struct(order..., rest...))`` per key: struct ordering
    compares field by field with NULL lowest, and the aggregate is computed
    partially before the shuffle, which keeps hot keys cheap.
    """
    rest = [c for c in df.columns if c not in keys]
    named = [c for c in order if isinstance(c, str)]
    extra = [_as_col(c).alias(f"__o{i}") for i, c in enumerate(order) if not isinstance(c, str)]
    if extra:
        packed = F.struct(*[_as_col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(c) for c in rest])
    else:
        # Plain column names: the row itself, order columns first, is the sort key.
        packed = F.struct(*[F.col(c).alias(c) for c in named],
                          *[F.col(c).alias(c) for c in rest if c not in named])
    return (df.groupBy(*keys).agg(F.min(packed).alias("__first"))
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])
            .select(*df.columns))


def sequential_index(df: DataFrame, order: list, name: str = "index") -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total ``order``.

    Rows are range-partitioned and sorted on ``order``; the position inside
    a partition comes from ``monotonically_increasing_id`` and each partition
    is shifted by the row count of the partitions before it (one small row
    per partition, broadcast). The sorted rows are checkpointed to the shared
    checkpoint folder first, so counts and rows come from the same layout
    even when tasks are retried. ``order`` must be a total order (end it with
    a unique key) for the result to be repeatable.
    """
    checkpoint_dir(df.sparkSession)
    order_cols = [_as_col(c) for c in order]
    local = (df.repartitionByRange(*order_cols)
             .sortWithinPartitions(*order_cols)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__pos", F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("long"), 33))
             .checkpoint(eager=True))
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__pos")).cast("long"))
            .drop("__pid", "__pos", "__off"))


def sequential_index_by_group(df: DataFrame, groups: list, order: list, name: str = "index") -> DataFrame:
    """As :func:`sequential_index`, for rows whose ``groups`` ascend with ``order`` and hold few rows each.

    No range has to be found first, so the rows are computed only once. One
    small row per group is broadcast.
    """
    group = F.struct(*[_as_col(c).alias(f"g{i}") for i, c in enumerate(groups)])
    inside = Window.partitionBy("__group").orderBy(*[_as_col(c) for c in order])
    local = stored(df.withColumn("__group", group).withColumn("__pos", F.row_number().over(inside)), "indexed")
    before = Window.orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("__group").agg(F.max("__pos").alias("__n")).select(
        "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__group")
            .withColumn(name, (F.col("__off") + F.col("__pos") - 1).cast("long"))
            .drop("__group", "__pos", "__off"))


def running_totals(df: DataFrame, keys: list[str], value: str, amounts: list[str]) -> DataFrame:
    """Running totals of ``amounts`` within each key, in ascending order of ``value``.

    Adds ``{amount}_upto``, which includes the row itself, and ``next_value``, the value that
    follows in the same key (NULL for the last). A pair of key and value must be unique. Rows
    are sorted by range and stored, and each range starts from the totals of those before it,
    so a key may hold most of the rows without landing in one task.
    """
    checkpoint_dir(df.sparkSession)
    part = F.spark_partition_id()
    ranged = df.repartitionByRange(*keys, value).withColumn("__part", part).checkpoint()
    inside = Window.partitionBy("__part", *keys).orderBy(value)
    # One row per range and key in it: as many as there are ranges and keys together.
    across = Window.partitionBy(*keys).orderBy("__part")
    starts = (ranged.groupBy("__part", *keys).agg(F.min(value).alias("__first"), *[F.sum(a).alias(a) for a in amounts])
              .select("__part", *keys, F.lead("__first").over(across).alias("__following"),
                      *[(F.sum(a).over(across) - F.col(a)).alias(f"__{a}_before") for a in amounts]))
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({f"{a}_upto": F.sum(a).over(upto) for a in amounts} | {"next_value": F.lead(value).over(inside)})
            .join(starts, ["__part", *keys])
            .withColumns({f"{a}_upto": F.col(f"{a}_upto") + F.col(f"__{a}_before") for a in amounts}
                         | {"next_value": F.coalesce("next_value", "__following")})
            .drop("__part", "__following", *[f"__{a}_before" for a in amounts]))
