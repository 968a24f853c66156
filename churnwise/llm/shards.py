"""Byte-bounded shards by extendible hashing.

A row's shard is named by the leading bits of its hash. A shard that is larger than the
limit splits on one more bit, and only such a shard does; the directory of shards lists
each one's bits. All sizes come from partial sums by hash prefix, so the rows themselves
are read once to measure them and once to be told their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import written

SHARD_BYTES = 64 << 20
ROW_BYTES = 16
STEP_BITS = 12


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits as a number; no bits give 0."""
    depth = F.lit(depth).cast("int") if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", bits, F.lit(64) - depth))


def shard_directory(rows: DataFrame, limit_bytes: int) -> DataFrame:
    """All shards of ``rows(bits, bytes)``: ``depth``, ``prefix``, ``shard_bytes``, ``shard_rows``."""
    found, depth, pending = None, 0, rows
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    while True:
        # Enough bits for nearly all shards at once; what is still too large goes on alone.
        last = min(63, depth + STEP_BITS + max(0, math.ceil(math.log2(total / limit_bytes + 1)) if not depth else 0))
        fine = (pending.groupBy(_prefix(F.col("bits"), last).alias("leaf"))
                .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        sizes = (fine.select(F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"), "leaf", "bytes", "rows")
                 .groupBy("depth", F.call_function("shiftrightunsigned", "leaf", F.lit(last) - F.col("depth"))
                          .alias("prefix"))
                 .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
                 .withColumn("fits", (F.col("shard_bytes") <= limit_bytes) | (F.col("shard_rows") == 1)))
        sizes = written(sizes, "shard_sizes")
        parents = sizes.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"),
                                                     F.col("prefix").alias("parent"))
        final = F.col("fits") | (F.col("depth") == 63)
        shards = sizes.where(final & (F.col("depth") > depth)).withColumn("parent", F.shiftright("prefix", 1)).join(
            parents, ["depth", "parent"]).drop("parent")
        shards = shards.unionByName(sizes.where(final & (F.col("depth") == depth)))
        found = shards if found is None else found.unionByName(shards)
        large = sizes.where(~F.col("fits") & (F.col("depth") == last)).select("prefix")
        if last == 63 or large.isEmpty():
            return found.drop("fits")
        pending = pending.withColumn("prefix", _prefix(F.col("bits"), last)).join(large, "prefix", "left_semi")
        depth = last


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """Give every document a shard of at most ``limit_bytes``.

    Returns one row for each input row: ``id_col``, ``n_bytes`` (UTF-8 bytes of the text plus
    a fixed allowance for the row), ``shard_id`` (its bits as text, empty if one shard holds
    all), ``shard_bytes``, ``shard_rows`` and ``oversized`` (a single document above the
    limit, alone in its shard). Null texts count as empty and null ids hash like a value.
    The first 32 bits follow from the id alone, the others also from the row's place in the
    input, so rows that repeat an id can be split as well.
    """
    measured = written(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long") + ROW_BYTES).alias("bytes"),
        F.monotonically_increasing_id().alias("place")), "measured")
    high = F.call_function("shiftrightunsigned", F.xxhash64("id"), F.lit(32))
    low = F.call_function("shiftrightunsigned", F.xxhash64("id", "place"), F.lit(32))
    rows = measured.select("id", "bytes", F.shiftleft(high, 32).bitwiseOR(low).alias("bits"))
    directory = written(shard_directory(rows, limit_bytes), "directory")
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())  # 64 at most
    places = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("bits"), d).alias("prefix"))
                                 for d in depths or [0]]))
    return (rows.select("id", "bytes", places.alias("p")).select("id", "bytes", "p.*")
            .join(directory, ["depth", "prefix"])
            .select(F.col("id").alias(id_col), F.col("bytes").alias("n_bytes"),
                    F.when(F.col("depth") == 0, F.lit("")).otherwise(
                        F.lpad(F.bin("prefix"), F.col("depth").cast("int"), F.lit("0"))).alias("shard_id"),
                    "shard_bytes", "shard_rows", (F.col("shard_bytes") > limit_bytes).alias("oversized")))
