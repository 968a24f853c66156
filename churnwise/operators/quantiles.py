"""Exact and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import nan_to_null
from churnwise.session import checkpoint_dir

# Default relative rank error of approximate quantiles (1 / accuracy).
APPROX_ACCURACY = 10_000
BRACKET_STEPS = 500  # a wanted rank is searched among about 3 / 500 of the values


def _brackets(ranks: list[int], n: int, spaced: list, margin: int) -> list[tuple]:
    """Ranges of values, each (low, high), that hold the wanted ranks; None leaves a side open.

    ``spaced`` has the approximate values at evenly spaced ranks. Ranges that touch are merged.
    """
    steps, found = len(spaced) - 1, []
    for rank in sorted(set(ranks)):
        at = rank * steps // n
        low = spaced[at - margin] if at >= margin else None
        high = spaced[at + 1 + margin] if at + 1 + margin <= steps else None
        if found and (found[-1][1] is None or low is None or low <= found[-1][1]):
            low = found.pop()[0]
        found.append((low, high))
    return found


def _inside(value: Column, brackets: list[tuple], kind: str) -> Column:
    """``value`` where it lies in a bracket, the next bracket's low end where it lies before
    one, and NULL beyond the last."""
    out = F
    for low, high in brackets:
        if low is not None:
            out = out.when(value < F.lit(low).cast(kind), F.lit(low).cast(kind))
        if high is None:
            return value if out is F else out.otherwise(value)
        out = out.when(value <= F.lit(high).cast(kind), value)
    return out


def values_at_ranks(values: DataFrame, ranks_of, margin: int = 1) -> tuple[dict[int, int], dict[tuple[int, int], object]]:
    """Exact values at chosen ranks of several columns, without sorting the columns.

    ``values`` has rows (``c``: column number, ``v``: a number, date or time, never NULL) and
    ``ranks_of(n)`` gives the wanted 0-based ranks of a column with n values. Returns each
    column's n and the value per (column, rank).

    A first pass sketches each column's distribution, which brackets every wanted rank between
    two values. A second pass counts each different value inside the brackets, and all values
    before a bracket together. These few counts are sorted by range and stored; one total per
    column and partition tells which partitions hold the wanted ranks, and only those are
    searched. Should a sketch ever miss a rank, the search is repeated with wider brackets.
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    spacing = [i / BRACKET_STEPS for i in range(BRACKET_STEPS + 1)]
    sketched = values.groupBy("c").agg(F.count("*").alias("n"), F.percentile_approx("v", spacing, 10 * BRACKET_STEPS).alias("v")).collect()
    sizes = {s["c"]: s["n"] for s in sketched}
    ranks = {c: sorted(set(ranks_of(n))) for c, n in sizes.items()}
    if not any(ranks.values()):
        return sizes, {}
    kind, inside = dict(values.dtypes)["v"], F
    for s in sketched:
        if ranks[s["c"]]:
            inside = inside.when(F.col("c") == s["c"], _inside(F.col("v"), _brackets(ranks[s["c"]], s["n"], s["v"], margin), kind))
    placed = values.select("c", inside.alias("at"), (F.col("v") < inside).alias("before")).withColumnRenamed("at", "v")
    counts = (placed.where(F.col("v").isNotNull()).groupBy("c", "v")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("before").alias("before"))
              .repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()).checkpoint())
    totals = counts.groupBy("c", "part").agg(F.sum("n").alias("n")).orderBy("c", "part").collect()
    wanted, start = [], dict.fromkeys(sizes, 0)
    for t in totals:
        c, first = t["c"], start[t["c"]]
        wanted += [(c, t["part"], r, r - first) for r in ranks[c] if first <= r < first + t["n"]]
        start[c] += t["n"]
    places = spark.createDataFrame(wanted, "c int, part int, rank long, place long")
    # At most one row per wanted rank, so both joins may broadcast it.
    searched = counts.join(F.broadcast(places.select("c", "part").distinct()), ["c", "part"], "left_semi")
    upto = searched.withColumn("upto", F.sum("n").over(
        Window.partitionBy("c", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("upto") - F.col("n") + F.col("before")
    found = (upto.join(F.broadcast(places), ["c", "part"]).where((F.col("place") < F.col("upto")) & (F.col("place") >= own))
             .select("c", "rank", "v").collect())
    if len(found) < sum(map(len, ranks.values())):
        return values_at_ranks(values, ranks_of, 8 * margin)
    return sizes, {(r["c"], r["rank"]): r["v"] for r in found}


def exact_quantile_table(df: DataFrame, columns: list[str],
                         qs: list[float]) -> dict[str, list[float] | None]:
    """Exact quantiles (linear interpolation at q·(n − 1)) of several columns.

    NULL and NaN are ignored; a column without values maps to None.
    """
    if not columns:
        return {}
    cells = F.array(*[F.struct(F.lit(i).alias("c"), nan_to_null(F.col(c)).alias("v"))
                      for i, c in enumerate(columns)])
    values = df.select(F.inline(cells)).where(F.col("v").isNotNull())

    def neighbours(n: int) -> list[int]:
        return [min(int(q * (n - 1)) + step, n - 1) for q in qs for step in (0, 1)]

    sizes, at = values_at_ranks(values, neighbours)
    out: dict[str, list[float] | None] = {}
    for i, c in enumerate(columns):
        if i not in sizes:
            out[c] = None
            continue
        n, out[c] = sizes[i], []
        for q in qs:
            pos = q * (n - 1)
            low = int(pos)
            a, b = at[i, low], at[i, min(low + 1, n - 1)]
            out[c].append(float(a if a == b else (low + 1 - pos) * a + (pos - low) * b))
    return out


def exact_quantile_values(df: DataFrame, column: str, qs: list[float]) -> list[float] | None:
    """Exact quantiles of one column; None when it has no non-NULL, non-NaN value."""
    return exact_quantile_table(df, [column], qs)[column]


def exact_quantiles(df: DataFrame, column: str, qs: list[float]) -> DataFrame:
    """One row per q: ``q``, ``value``. Fails when the column has no values."""
    values = exact_quantile_values(df, column, qs)
    if values is None:
        raise ValueError(f"column {column!r} has no values to take quantiles of")
    return df.sparkSession.createDataFrame(
        [(float(q), float(x)) for q, x in zip(qs, values)], "q double, value double")


def approx_quantile_values(df: DataFrame, column: str, qs: list[float],
                           accuracy: int = APPROX_ACCURACY) -> list[float] | None:
    """Approximate quantiles; each is a data value within rank n/accuracy of q·n.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    the sketches, so memory does not grow with the row count.
    """
    v = nan_to_null(F.col(column))
    row = df.select(v.alias("v")).agg(
        F.percentile_approx("v", [float(q) for q in qs], accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return None
    return [float(x) for x in row["q"]]


def approx_quantiles(df: DataFrame, column: str, qs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    values = approx_quantile_values(df, column, qs, accuracy)
    if values is None:
        raise ValueError(f"column {column!r} has no values to take quantiles of")
    return df.sparkSession.createDataFrame(
        [(float(q), float(x)) for q, x in zip(qs, values)], "q double, value double")
