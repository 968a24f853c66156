"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their
columns; the last returns the pieces of the packed sequences. ``run`` stores what a stage
returns and reads it again for the next, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.exact_copies import exact_copies
from churnwise.llm.near_copies import near_copies
from churnwise.llm.packing import pack_sequences
from churnwise.llm.quality import judge_quality
from churnwise.llm.repeated_passages import remove_repeated_passages
from churnwise.llm.storage import broadcast_below, written

NEAR_PERCENT = 80  # documents with this share of their word shingles in common, or more, are near copies


def _content(docs: DataFrame) -> list[Column]:
    """Values that differ whenever two rows do; maps have no hash, so their text stands for them."""
    values = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]
    return [v for c, value in zip(docs.columns, values) for v in (F.col(c).isNull(), value)]


def _only_kept(docs: DataFrame, judge: Callable[..., DataFrame], one_of_each: bool = True) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    Rows are judged by a key of id and content, as ids may be null or repeat. Only rows that
    agree in every column share a key; with ``one_of_each`` one of them stays.
    """
    key = "_".join(["row_key", *docs.columns])  # longer than any column's name, so it is free
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64(*_content(docs)).alias("mark")))
    kept = written(judge(keyed, id_col=key).where("kept").groupBy(F.col(key).alias("kept"))
                   .agg((F.count("*") > 1).alias("repeated")), "kept")

    def rows(keys: DataFrame) -> DataFrame:
        keys = broadcast_below(keys.select(F.col("kept").alias(key)), 64 * keys.count())
        return keyed.join(keys, key, "left_semi")

    if not one_of_each or kept.where("repeated").isEmpty():
        return rows(kept).select(docs.columns)
    return rows(kept.where("NOT repeated")).union(
        rows(kept.where("repeated")).dropDuplicates([key])).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only_kept(docs, judge_quality, one_of_each=False)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only_kept(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts; texts without words stay."""
    return _only_kept(docs, partial(near_copies, link_percent=NEAR_PERCENT))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that others repeat; ``n_chars`` follows the new text.

    A document without a repeated passage keeps its text as it is.
    """
    cut = remove_repeated_passages(docs, carry=docs.columns)
    changed = F.col("n_removed") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[F.when(changed, new[c]).otherwise(F.col("carried")[c]).alias(c) if c in new
                        else F.col("carried")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of token sequences of equal length."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
