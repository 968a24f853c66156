"""Ranked search of many queries at once, with the work that queries share done once.

Documents are ranked by how often they hold a query's terms; rare terms weigh more, and long
documents count less. A query's score is a sum over its terms, so queries that have terms in
common also have partial sums in common. These are mined before the search: the two summands
that most queries add up become a new summand, again and again, while at least two queries
share it. The result is a graph in which each partial sum is computed once for each document
and used by all queries that need it.

All scores are integers, so they don't depend on the order of the additions.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import written

TOP = 50
BLOCK_QUERIES = 512
RUN_TERMS = 64  # longer queries are mined for shared sums in runs of this many terms
SLICE_BYTES = 2 << 20
CELLS = 1 << 21  # partial sums held at a time
MERGED_TASKS = 256
LAST_ID = np.iinfo(np.int64).max  # stands for a null id, which ranks last among equal scores

# Letters, digits and all non-ASCII characters form terms. Of letters only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, a few megabytes at a time."""
    text = text.translate(TERM_BYTES)
    at = 0
    while at < len(text):
        stop = text.find(b" ", at + SLICE_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].split()
        at = stop


@dataclass
class SharedSums:
    """How to get every query's score from term scores.

    ``levels`` lists new columns, each the sum of two earlier ones, in groups that depend on
    earlier groups only. ``columns`` holds what is left to add up for all queries, one after
    the other, and ``begin`` where each query starts there.
    """

    n_terms: int
    levels: list[np.ndarray]
    columns: np.ndarray
    begin: np.ndarray

    @property
    def width(self) -> int:
        return self.n_terms + sum(level.shape[1] for level in self.levels)

    def additions(self) -> int:
        """Additions per document."""
        return self.width - self.n_terms + len(self.columns) - len(self.begin)

    def evaluate(self, sums: np.ndarray) -> np.ndarray:
        """Scores (queries x documents) from ``sums``, whose first rows hold the term scores."""
        at = self.n_terms
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at:at + len(left)])
            at += len(left)
        return np.add.reduceat(sums[self.columns], self.begin, axis=0)


def mine_shared_sums(queries: list[list[int]], n_terms: int) -> SharedSums:
    """Find the partial sums that queries (lists of distinct terms, none empty) have in common."""
    used = np.bincount([t for q in queries for t in q], minlength=n_terms)
    runs, owner = [], []
    for number, query in enumerate(queries):
        common_first = sorted(query, key=lambda t: (-used[t], t))
        for at in range(0, len(query), RUN_TERMS):
            runs.append(set(common_first[at:at + RUN_TERMS]))
            owner.append(number)
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for number, run in enumerate(runs):
        for pair in combinations(sorted(t for t in run if used[t] > 1), 2):
            holders[pair].add(number)
    queue = [(-len(h), pair) for pair, h in holders.items() if len(h) > 1]
    heapq.heapify(queue)
    made: list[tuple[int, int]] = []
    while queue:
        count, pair = heapq.heappop(queue)
        sharing = holders[pair]
        if len(sharing) != -count:
            if len(sharing) > 1:
                heapq.heappush(queue, (-len(sharing), pair))
            continue
        new = n_terms + len(made)
        made.append(pair)
        partners = set()
        for number in list(sharing):
            runs[number] -= set(pair)
            for other in runs[number]:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(number)
                holders[other, new].add(number)
                partners.add(other)
            runs[number].add(new)
        sharing.clear()
        for other in partners:
            if len(holders[other, new]) > 1:
                heapq.heappush(queue, (-len(holders[other, new]), (other, new)))
    return _in_levels(runs, owner, made, n_terms)


def _in_levels(runs: list[set[int]], owner: list[int], made: list[tuple[int, int]], n_terms: int) -> SharedSums:
    """Renumber the shared sums so that all sums of one depth lie side by side."""
    depth = [0] * n_terms
    for a, b in made:
        depth.append(1 + max(depth[a], depth[b]))
    order = sorted(range(len(depth)), key=lambda c: (depth[c], c))
    place = np.empty(len(depth), np.int64)
    place[order] = np.arange(len(order))
    levels: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for column in order[n_terms:]:
        levels[depth[column]].append(made[column - n_terms])
    columns = [(q, place[c]) for q, run in zip(owner, runs) for c in sorted(run)]
    begin = np.flatnonzero(np.diff([-1, *(q for q, _ in columns)]))
    return SharedSums(n_terms, [place[np.array(level)].T for level in levels.values()],
                      np.array([c for _, c in columns], np.int64), begin)


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms and how often it holds the terms of ``vocabulary``.

    Documents without any term are left out.
    """
    def run(batches):
        for batch in batches:
            numbers, terms, counts = [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                n, found = 0, np.zeros(0, np.int64)
                for part in terms_of(text.as_py() or b""):
                    n += len(part)
                    known = np.fromiter(map(vocabulary.get, part, repeat(-1)), np.int64, len(part))
                    found = np.append(found, known[known >= 0])
                of, often = np.unique(found, return_counts=True)
                numbers.append(n)
                terms.append(of.astype(np.int32))
                counts.append(often.astype(np.int64))
            kept = pa.array(np.array(numbers, np.int64) > 0)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(numbers, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int64()))], ["id", "n_terms", "terms", "counts"]).filter(kept)

    return docs.mapInArrow(run, "id long, n_terms long, terms array<int>, counts array<long>")


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Places of each query's ``top`` best rows: high scores first, then low ids."""
    order = np.lexsort((doc, -score, query))
    ranked = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return order[rank < top]


def _search(counts: DataFrame, plan: SharedSums, weights: np.ndarray, n_docs: int, all_terms: int, top: int) -> DataFrame:
    """The ``top`` best documents of each query within each task."""
    width = max(1, CELLS // plan.width)

    def run(batches):
        query, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        bar = np.ones(len(plan.begin), np.int64)  # what a document must score to matter
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch.slice(at, width)
                ids = part["id"].fill_null(LAST_ID).to_numpy()
                sizes = np.diff(part["terms"].offsets.to_numpy())
                length = np.array([50 + 50 * n * n_docs // all_terms for n in part["n_terms"].to_pylist()], np.int64)
                term, often = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                place = np.repeat(np.arange(len(ids)), sizes)
                sums = np.zeros((plan.width, len(ids)), np.int64)
                sums[term, place] = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * length[place]))
                scores = plan.evaluate(sums)
                q, d = np.nonzero(scores >= bar[:, None])
                query, score, doc = np.append(query, q), np.append(score, scores[q, d]), np.append(doc, ids[d])
                keep = _best(query, score, doc, top)
                query, score, doc = query[keep], score[keep], doc[keep]
                full = np.flatnonzero(np.bincount(query, minlength=len(bar)) == top)
                bar[full] = score[np.searchsorted(query, full, "right") - 1]
        task = np.full(len(query), TaskContext.get().partitionId(), np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(query), pa.array(score), pa.array(doc, mask=doc == LAST_ID), pa.array(task)],
            ["query", "score", "doc", "task"])

    return counts.mapInArrow(run, "query long, score long, doc long, task long")


def _top_rows(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``top`` best documents for every query, out of all documents.

    With N documents that hold a term, L terms in them, and df documents that hold term t, the
    weight of t is floor(1000 ln((2N + 2) / (2 df + 1))). A document with n terms, tf of them t,
    scores weight * (10**9 tf div (1000 tf + 20 (50 + 50 n N div L))) for t, and the sum over
    the query's distinct terms in all.

    Returns ``query_id_col``, ``rank`` (from 1), ``id_col`` (an integer column) and ``score``.
    Only scores above 0 count, and equal scores rank by ascending id, null last. Null and empty
    texts match nothing. Equal rows of ``queries`` count once; queries that differ in text are
    ranked apart even if they share an id. Repeated documents rank side by side.

    Queries are handled in blocks of about ``block_queries``, each with a pass over the texts,
    so neither the driver nor a task ever holds more than one block.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    queries = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    blocks = max(1, math.ceil(queries.count() / block_queries))
    block = F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks))
    results = [_rank_block(docs, queries.where(block == b), top) for b in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("query_id").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def _rank_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    texts = [(row["query_id"], {t for part in terms_of((row["text"] or "").encode()) for t in part})
             for row in queries.orderBy("query_id", "text").collect()]
    texts = [(query_id, terms) for query_id, terms in texts if terms]
    ids = [(number, query_id) for number, (query_id, _) in enumerate(texts)]
    names = spark.createDataFrame(ids, f"query long, query_id {queries.schema['query_id'].dataType.simpleString()}")
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in texts))))}
    counts = written(_term_counts(docs, vocabulary), "term_counts")
    n_docs, all_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
    if not texts or not n_docs:
        return names.limit(0).select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc"),
                                     F.lit(0).cast("long").alias("score"))
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = mine_shared_sums([[vocabulary[t] for t in terms] for _, terms in texts], len(vocabulary))
    found = _search(counts, plan, weights, n_docs, all_terms, top)
    # First within groups of tasks, so that the last step stays small with any number of tasks.
    found = _top_rows(found.withColumn("task", F.floor(F.col("task") / MERGED_TASKS)), top, "query", "task")
    return _top_rows(found, top, "query").join(F.broadcast(names), "query").select("query_id", "rank", "doc", "score")
