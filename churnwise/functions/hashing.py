"""Seeded per-key uniforms that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed, key: Column, salt: str = "") -> Column:
    """A value in [0, 1) drawn from ``md5("{salt}{seed}:{key}")``.

    The first 8 hex digits of the digest give a 32-bit integer; the draw
    depends only on the seed, the salt and the key, so reruns, repartitioning
    and engines that implement md5 (DuckDB included) agree.
    """
    text = F.concat(F.lit(f"{salt}{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_uniform_sql(seed, key_sql: str, salt: str = "") -> str:
    """The same draw as :func:`seeded_uniform`, written in DuckDB SQL."""
    return (f"(('0x' || substr(md5('{salt}{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))"
            f"::UBIGINT::DOUBLE / 4294967296.0)")
