"""Quality scores learned from preferences between documents (a Bradley-Terry model).

A document has a strength, a weighted sum of its text statistics. Of two labelled documents,
the one with the better label should win, and the chance of that is the logistic function of
the difference in strength. The weights follow from the logistic loss over pairs that hold every
labelled document.
A quantile of the labelled documents' strengths is the bar that a document has to reach; its
score is its chance to win against a document that lies exactly on the bar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W
from churnwise.llm.storage import written
from churnwise.operators.quantiles import values_at_ranks

BLOCK_ROWS = 20_000  # labelled documents that one task compares with each other
LABEL_ROWS = 100  # rows of each label that a block has at least, if there are so many
ROUNDS = 10  # comparisons that each labelled document starts
PENALTY = 1.0
SEED = 17
SLICE_BYTES = 1 << 20

# Groups of characters whose share of a text says something about its quality.
CHARACTER_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n\r", ".,;:",
                    "?!", "'\"()-", "|", "#*$%&@+", "<>{}[]=/\\_~^`"]
SMALLEST_SHARE = 1e-3
N_STATISTICS = len(CHARACTER_GROUPS) + 5


def _group_table() -> np.ndarray:
    """The group of every byte; bytes of non-ASCII characters form the last one."""
    table = np.full(256, len(CHARACTER_GROUPS), np.uint8)
    for number, group in enumerate(CHARACTER_GROUPS):
        table[list(group.encode())] = number
    return table


GROUP_OF = _group_table()


def _magnitude(share: np.ndarray) -> np.ndarray:
    """Shares on a logarithmic scale from 0, so that one in a hundred differs from none."""
    return np.log1p(share / SMALLEST_SHARE)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, vocabulary, repetition and kinds of characters."""
    _, offsets = W.text_buffers(texts)
    parts = [_statistics(texts.slice(a, b - a)) for a, b in W.slices(offsets, SLICE_BYTES)]
    return np.concatenate(parts) if parts else np.zeros((0, N_STATISTICS))


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = W.text_buffers(texts)
    size = np.maximum(np.diff(offsets), 1)
    groups = GROUP_OF[data]
    counts = np.zeros((len(texts), len(CHARACTER_GROUPS) + 1))
    for number in range(counts.shape[1]):
        at = np.flatnonzero(groups == number)
        counts[:, number] = np.diff(np.searchsorted(at, offsets))
    words, n_words = W.word_hashes(texts, lower=True)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    again = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    repeated = np.bincount(row[1:][again].astype(np.int64), minlength=len(texts))
    sorted_words = np.sort(row << np.uint64(44) | words >> np.uint64(20))
    first = np.r_[True, sorted_words[1:] != sorted_words[:-1]][:len(words)]
    distinct = np.bincount((sorted_words[first] >> np.uint64(44)).astype(np.int64), minlength=len(texts))
    some = np.maximum(n_words, 1)
    return np.column_stack([np.log1p(n_words), np.log1p(distinct), distinct / some, _magnitude(repeated / some),
                            _magnitude(counts / size[:, None])])


@dataclass
class Ranking:
    """How strength follows from a text's statistics, and the strength that a good text reaches."""

    weights: np.ndarray
    bar: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The chance to win against a document that lies on the bar."""
        return 1 / (1 + np.exp(-np.clip(statistics @ self.weights - self.bar, -30, 30)))


def _statistics_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))],
                                             ["id", "statistics"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, statistics array<double>")


def _blocks(rows: DataFrame, sizes: dict[float, int], block_rows: int) -> DataFrame:
    """All ``rows`` dealt into blocks of about ``block_rows``, each packed as bytes.

    Rows with a rare label go to several blocks, so that every block can compare it with others.
    """
    blocks = math.ceil(sum(sizes.values()) / block_rows)
    copies = F.create_map(*[F.lit(x) for label, n in sizes.items()
                            for x in (label, min(blocks, math.ceil(LABEL_ROWS * blocks / n)))])
    at = F.explode(F.sequence(F.lit(0), copies[F.col("label")] - 1)).alias("copy")

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        table = np.column_stack([np.stack(block["statistics"]), block["label"]])
        table = table[np.lexsort(table.T)]  # however the rows arrived
        return pd.DataFrame({"block": [key[0]], "rows": [table.tobytes()]})

    dealt = rows.select("*", at).withColumn("block", F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(blocks)).cast("int"))
    return written(dealt.groupBy("block").applyInPandas(pack, "block int, rows binary"), "quality_blocks")


def _compared(table: np.ndarray, rounds: int, seed: list[int]) -> np.ndarray:
    """By how much the better row of each pair exceeds the other, in every statistic.

    Each row meets ``rounds`` rows with other labels, and each of those labels equally often.
    """
    statistics, (values, label_of) = table[:, :-1], np.unique(table[:, -1], return_inverse=True)
    if len(values) < 2:
        return np.zeros((0, statistics.shape[1]))
    draw = np.random.default_rng(seed)
    sizes = np.bincount(label_of)
    by_label, begin = np.argsort(label_of, kind="stable"), np.cumsum(sizes) - sizes
    own = np.repeat(label_of, rounds)
    other = (own + draw.integers(1, len(values), len(own))) % len(values)
    opponent = by_label[begin[other] + (draw.random(len(own)) * sizes[other]).astype(np.int64)]
    gain = statistics[np.repeat(np.arange(len(table)), rounds)] - statistics[opponent]
    return np.where((own > other)[:, None], gain, -gain)


def fit_ranking(rows: DataFrame, rounds: int = ROUNDS, penalty: float = PENALTY, reject_share: float | None = None,
                block_rows: int = BLOCK_ROWS) -> Ranking:
    """Learn from ``rows`` (id, label, statistics); of two labels the larger is the better one.

    Every row is compared with ``rounds`` others. Tasks add up what the pairs of a block say
    about the weights, so only sums reach the driver. The bar is the exact ``reject_share``
    quantile of all rows' strengths, by default the share of rows with the label 0. Without
    two different labels nothing can be learned, and all documents get the better or the
    worse half of the scores, as the labels say.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().orderBy("label").collect()}
    n = sum(sizes.values())
    reject_share = sizes.get(0.0, 0) / max(n, 1) if reject_share is None else reject_share
    if len(sizes) < 2:
        return Ranking(np.zeros(N_STATISTICS), 2 * reject_share - 1)
    spread = np.array(rows.agg(*[F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS)]).first(), float)
    spread[spread < 1e-9] = np.inf  # what never varies has no weight
    blocks = _blocks(rows, sizes, block_rows)
    weights = np.zeros(N_STATISTICS)

    def slopes(batches):
        for block in (row for batch in batches for row in batch.to_pylist()):
            table = np.frombuffer(block["rows"]).reshape(-1, N_STATISTICS + 1)
            gain = _compared(table, rounds, [SEED, block["block"]]) / spread
            lose = 1 / (1 + np.exp(np.clip(gain @ weights, -30, 30)))
            sums = np.vstack([gain.T @ lose, gain.T @ (gain * (lose * (1 - lose))[:, None])])
            yield pa.RecordBatch.from_arrays([pa.array([block["block"]], pa.int32()), pa.array([sums.tobytes()])], ["block", "sums"])

    for _ in range(50):  # Newton steps
        found = blocks.mapInArrow(slopes, "block int, sums binary").orderBy("block").collect()
        slope, *hessian = sum(np.frombuffer(r["sums"]).reshape(-1, N_STATISTICS) for r in found)
        step = np.linalg.solve(hessian + penalty * np.eye(N_STATISTICS), slope - penalty * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    weights = weights / spread

    strength = F.arrow_udf(lambda s: pa.array(s.flatten().to_numpy().reshape(len(s), -1) @ weights), "double")
    strengths = written(rows.select(F.lit(0).alias("c"), strength("statistics").alias("v")), "strengths")
    at = min(max(round(reject_share * n), 1), n - 1)
    _, found = values_at_ranks(strengths, lambda _: [at - 1, at])
    return Ranking(weights, (found[0, at - 1] + found[0, at]) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Ranking:
    """Fit a ranking on all labelled documents.

    Texts are reduced to their statistics before they meet the labels, so no text is shuffled.
    Labels without an id, a value or a document don't count.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    return fit_ranking(written(_statistics_of(docs, id_col, text_col).join(known, "id"), "labelled_statistics"))


def score_quality(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without words; repeated rows get equal scores.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            scores = ranking.score(text_statistics(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["id", "score", "predicted"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
