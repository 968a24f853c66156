"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks are sorted and numbered, so
equal blocks and no others share a number. Neighbouring numbers are then paired, the
distinct pairs sorted and numbered again, and so on until one number is left for each
document. Documents of equal length and number are equal, without any hash deciding it.

A hash is used the other way round only: a text whose block hashes no other text shows
differs from all others, so its blocks need not be shuffled and named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import broadcast_below, written

BLOCK_BYTES = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _blocks(data: Column, size: int) -> Column:
    """Consecutive pieces of ``size`` bytes; an empty text has one empty piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def _block_hash(data: Column, size: int) -> Column:
    return F.xxhash64(F.transform(_blocks(data, size), lambda b: F.xxhash64(b)))


def _named(blocks: DataFrame, content: list[str]) -> DataFrame:
    """Replace ``content`` by ``name``, a number that all equal contents and no others share.

    The distinct contents are sorted by hash and content, so that blocks which begin alike
    spread over all tasks, and numbered as they lie; the stored table fixes the numbers.
    """
    mark = F.xxhash64(*content)
    names = written(blocks.select(*content).distinct().repartitionByRange(mark).sortWithinPartitions(mark, *content)
                    .withColumn("name", F.monotonically_increasing_id()), "numbers")
    return blocks.join(names, content).drop(*content)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal once A-Z is lower-cased.

    Returns one row for each input row: ``id_col``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. Null counts as an
    empty text, and all empty texts form one group. Rows that repeat an id and its text
    count one by one and share their ``kept``; a null id is never the one kept unless its
    group has no other.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = docs.select("id", _with(lower_ascii(F.col("text")).cast("binary"), lambda data: F.struct(
        F.sha2(data, 256).alias("text_sha256"), F.octet_length(data).alias("n_bytes"),
        _block_hash(data, block_bytes).alias("mark"))).alias("d"))
    described = written(described.select("id", "d.*"), "described")

    alike = (described.groupBy("n_bytes", "mark").agg(F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    candidates = written(described.join(alike, ["n_bytes", "mark"]).select("id", "n_bytes", "mark").distinct(),
                         "candidates")
    some = broadcast_below(candidates.withColumnRenamed("id", "candidate"), 64 * candidates.count())
    # Rows may share an id, so each must also have the length and hash that its candidate has.
    texts = docs.join(some, F.col("id").eqNullSafe(F.col("candidate"))).where(
        (F.octet_length(lower_ascii(F.col("text"))) == F.col("n_bytes")) & (_with(lower_ascii(F.col("text")).cast("binary"), lambda data: _block_hash(data, block_bytes)) == F.col("mark")))
    blocks = texts.select("id", "n_bytes", "mark", F.posexplode(
        _with(lower_ascii(F.col("text")).cast("binary"), lambda data: _blocks(data, block_bytes))).alias("at", "block"))
    names = written(_named(written(blocks, "blocks"), ["block"]), "names")
    most = names.agg(F.max("at")).first()[0] or 0
    while most:
        pairs = (names.groupBy("id", "n_bytes", "mark", F.shiftright("at", 1).alias("half"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
                 .withColumnRenamed("half", "at"))
        names = written(_named(pairs, ["left", "right"]), "names")
        most //= 2

    owner = names.select(F.col("id").alias("owner"), F.col("n_bytes").alias("own_bytes"),
                         F.col("mark").alias("own_mark"), "name").distinct()
    named = described.join(owner, F.col("id").eqNullSafe(F.col("owner")) & (F.col("n_bytes") == F.col("own_bytes"))
                           & (F.col("mark") == F.col("own_mark")), "left").drop("owner", "own_bytes", "own_mark")
    groups = (named.where(F.col("name").isNotNull()).groupBy("n_bytes", "name")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return (named.join(groups, ["n_bytes", "name"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
            .select(id_col, "keep_id", "group_size", "kept", "text_sha256"))
