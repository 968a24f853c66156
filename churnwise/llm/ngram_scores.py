"""Language-model scores of documents: stupid backoff over word bigrams of the corpus.

The tables of n-gram counts are partitioned by hash. Every document sends its distinct
n-grams to the partitions that count them, gets each one's count in the corpus back, and
sums the scores of its words. A word after a known pair scores ``count(pair) / count(first
word)``; after an unknown pair it backs off to ``0.4 * count(word) / words``. A document's
own n-grams don't count for it, so a text isn't fluent merely for being in the corpus.

N-grams are shuffled packed: a row for each chunk of text and partition. Those that fill
more than a small share of the corpus are counted apart and broadcast: there can't be more
of them than that share allows. They make up much of every text, so far less is shuffled,
and a word in every document overloads no partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm import words as W
from churnwise.llm.answers import meet, parts_of
from churnwise.llm.storage import partitions, written

BACKOFF = 0.4
CHUNK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
HASH_BYTES = 5
HASH_MASK = np.uint64((1 << (8 * HASH_BYTES)) - 1)
# An n-gram is frequent if it fills over 1/FREQUENT of the corpus or, with very many partitions,
# over 1/FREQUENT_SHARE of an average one.
FREQUENT = 1 << 17
FREQUENT_SHARE = 8


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of the pair that ends in each word (0 for a first word), and word counts."""
    words, counts = W.word_hashes(texts)
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = W.mix(words[:-1] * np.uint64(W.WINDOW_BASES[0]) + words[1:])
    starts = (np.cumsum(counts) - counts)[counts > 0]
    pairs[starts] = 0
    return words, pairs, counts


def _distinct(texts: pa.Array, frequent: np.ndarray, buckets: int):
    """Each text's distinct n-grams that aren't frequent, by text, bucket and hash.

    Both passes over a text rely on this order: answers come back without the n-grams.
    """
    words, pairs, counts = _ngrams(texts)
    row = np.repeat(np.arange(len(counts)), counts)
    grams, row = np.r_[words, pairs[pairs != 0]], np.r_[row, row[pairs != 0]]
    if len(frequent):
        near = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
        rare = frequent[near] != grams
        grams, row = grams[rare], row[rare]
    order = np.lexsort((grams, grams % np.uint64(buckets), row))
    grams, row = grams[order], row[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])][:len(grams)]
    return grams, row, new, (words, pairs, counts)


def _frequent(docs: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that fill over a set share of the corpus, and their exact counts."""
    def count(known: np.ndarray | None):
        def run(batches):
            for batch in batches:
                _, offsets = W.text_buffers(batch["text"])
                for start, stop in W.slices(offsets, CHUNK_BYTES):
                    words, pairs, _ = _ngrams(batch["text"].slice(start, stop - start))
                    grams, n = np.unique(np.r_[words, pairs[pairs != 0]], return_counts=True)
                    # A share of the corpus is reached in some chunk at least.
                    use = np.isin(grams, known) if known is not None else n * share >= n.sum()
                    yield pa.RecordBatch.from_arrays([pa.array(np.r_[grams[use].astype(np.int64), 0]),
                                                      pa.array(np.r_[n[use], n.sum()])], ["gram", "n"])
        return run

    share = max(FREQUENT, FREQUENT_SHARE * buckets * 2)

    def totals(known=None) -> DataFrame:
        return docs.select("text").mapInArrow(count(known), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))

    found = written(totals(), "frequent")
    everything = (found.where("gram = 0").agg(F.max("n")).first()[0] or 0)
    # At most ``share`` n-grams can pass.
    grams = [r[0] for r in found.where((F.col("gram") != 0) & (F.col("n") * share >= everything)).select("gram").collect()]
    grams = np.sort(np.array(grams, np.int64).astype(np.uint64))
    exact = {r[0]: r[1] for r in totals(grams).where("gram <> 0").collect()} if len(grams) else {}
    return grams, np.array([exact[g] for g in grams.astype(np.int64).tolist()], np.int64)


def _packed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].reshape(-1)


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from consecutive pieces of ``data`` that end at ``ends``."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _planes(counts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Counts as binaries, all lowest bytes first, so that the many zeros above them compress away.

    Four bytes are enough: what occurs more often is among the frequent n-grams.
    """
    raw = np.ascontiguousarray(counts.astype("<u4")).view(np.uint8).reshape(-1, 4)
    return pa.array([raw[a:b].T.tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)], pa.binary())


def _from_planes(data) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by the counts of all others.

    Returns one row for each input row: ``id_col``, ``n_words``, ``n_backoff`` (words scored
    without their predecessor), ``log_score`` (sum of natural logarithms) and
    ``log_score_per_word`` (null without words). Null and empty texts have no words and
    score 0. A word that no other document has counts as half an occurrence. Rows that
    repeat id and text count as documents of their own and get the same score.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("id", "text"))
    buckets = partitions(docs)
    frequent, frequent_counts = _frequent(docs, buckets)

    def send(batches):
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                grams, row, new, _ = _distinct(part["text"], frequent, buckets)
                first = np.flatnonzero(new)
                own = np.diff(np.r_[first, len(grams)])
                grams, row = grams[first], row[first]
                bucket = (grams % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                bucket, row, grams, own = bucket[order], row[order], grams[order], own[order]
                starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])][:len(row)])
                sizes = np.diff(np.r_[starts, len(row)])
                edges = np.searchsorted(bucket, np.arange(buckets + 1))
                docs_at = np.searchsorted(starts, edges).astype(np.int32)
                marks = part["mark"].to_numpy()[row[starts]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(buckets, dtype=np.int32)),
                    pa.ListArray.from_arrays(docs_at, pa.array(marks)),
                    pa.ListArray.from_arrays(docs_at, pa.array(sizes.astype(np.int32))),
                    _binaries(_packed(grams // np.uint64(buckets) & HASH_MASK), HASH_BYTES * edges[1:]),
                    _planes(own, edges[1:])], ["bucket", "marks", "sizes", "grams", "times"])

    def count(batches):
        marks, sizes, grams, own, bucket = [], [], [], [], None
        for batch in batches:
            for i in range(batch.num_rows):
                bucket = batch["bucket"][i].as_py()
                raw = np.frombuffer(batch["grams"][i].as_buffer(), np.uint8).reshape(-1, HASH_BYTES)
                full = np.zeros((len(raw), 8), np.uint8)
                full[:, :HASH_BYTES] = raw
                marks.append(batch["marks"][i].values.to_numpy())
                sizes.append(batch["sizes"][i].values.to_numpy())
                grams.append(full.reshape(-1).view(np.uint64))
                own.append(_from_planes(batch["times"][i].as_buffer()))
        if bucket is None or not sum(map(len, grams)):
            return
        grams, own = np.concatenate(grams), np.concatenate(own)
        order = np.argsort(grams, kind="stable")
        new = np.r_[True, np.diff(grams[order]) != 0]
        total = np.add.reduceat(own[order], np.flatnonzero(new))
        others = np.empty(len(grams), np.int64)
        others[order] = total[np.cumsum(new) - 1]
        others -= own
        marks, sizes = np.concatenate(marks), np.concatenate(sizes)
        part = parts_of(marks, buckets)
        order = np.argsort(np.repeat(part, sizes), kind="stable")
        others, by_part = others[order], np.argsort(part, kind="stable")
        marks, sizes, part = marks[by_part], sizes[by_part], part[by_part]
        docs_at = np.searchsorted(part, np.arange(buckets + 1)).astype(np.int32)
        ends = np.r_[0, np.cumsum(sizes)][docs_at[1:]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, bucket, np.int32)),
            pa.ListArray.from_arrays(docs_at, pa.array(marks)),
            pa.ListArray.from_arrays(docs_at, pa.array(sizes.astype(np.int32))), _planes(others, ends)],
            ["part", "bucket", "marks", "sizes", "counts"])

    answers = (docs.select("mark", "text")
               .mapInArrow(send, "bucket int, marks array<long>, sizes array<int>, grams binary, times binary")
               .repartitionById(buckets, "bucket")
               .mapInArrow(count, "part int, bucket int, marks array<long>, sizes array<int>, counts binary"))

    def score(known, batch):
        _, offsets = W.text_buffers(batch["text"])
        for start, stop in W.slices(offsets, SLICE_BYTES):
            yield _scores(batch.slice(start, stop - start), known, frequent, frequent_counts, buckets)

    schema = (T.StructType().add("id", docs.schema["id"].dataType).add("n_words", "long").add("n_backoff", "long")
              .add("partial", "double"))
    sums = written(meet(docs, answers, buckets, _by_document, score, schema), "scores")
    total = sums.agg(F.sum("n_words")).first()[0] or 1
    full = F.col("partial") + F.col("n_backoff") * (F.log(F.lit(BACKOFF)) - F.log(F.lit(float(max(total, 1)))))
    return sums.select(F.col("id").alias(id_col), "n_words", "n_backoff", full.alias("log_score"),
                       F.when(F.col("n_words") > 0, full / F.col("n_words")).alias("log_score_per_word"))


def _by_document(answers: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The counts that a part's documents were told, each document's by bucket and n-gram."""
    marks, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in answers:
        for i in range(batch.num_rows):
            own, sizes = batch["marks"][i].values.to_numpy(), batch["sizes"][i].values.to_numpy()
            n = _from_planes(batch["counts"][i].as_buffer())
            # Rows that repeat id and text were told the same; once is enough.
            first = np.zeros(len(own), bool)
            first[np.unique(own, return_index=True)[1]] = True
            marks.append(np.repeat(own[first], sizes[first]))
            counts.append(n[np.repeat(first, sizes)])
    marks, counts = np.concatenate(marks), np.concatenate(counts)
    order = np.argsort(marks, kind="stable")
    return marks[order], counts[order]


def _scores(part: pa.RecordBatch, told: tuple[np.ndarray, np.ndarray], frequent: np.ndarray,
            frequent_counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sum each document's word scores, all but the constant that every backed-off word adds."""
    grams, row, new, (words, pairs, counts) = _distinct(part["text"], frequent, buckets)
    marks = part["mark"].to_numpy()
    begins, ends = np.searchsorted(told[0], marks, "left"), np.searchsorted(told[0], marks, "right")
    assert (ends - begins == np.bincount(row[new], minlength=len(marks))).all(), "an n-gram got no answer"
    known = np.concatenate([told[1][a:b] for a, b in zip(begins, ends)] or [np.zeros(0, np.int64)])
    doc_of = np.repeat(np.arange(len(counts)), counts)
    distinct, distinct_row = grams[new], row[new]
    # Look a document's n-grams up by hash and document.
    keys = W.mix(distinct + distinct_row.astype(np.uint64) * np.uint64(W.BYTE_BASE))
    order = np.argsort(keys)
    keys, known = keys[order], known[order]

    def others(which: np.ndarray) -> np.ndarray:
        out = np.zeros(len(which), np.int64)
        if len(keys):
            key = W.mix(which + doc_of.astype(np.uint64) * np.uint64(W.BYTE_BASE))
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            out = np.where(keys[at] == key, known[at], 0)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, which), len(frequent) - 1)
            hit = np.flatnonzero(frequent[at] == which)
            _, inverse, own = np.unique(W.mix(which[hit] + doc_of[hit].astype(np.uint64) * np.uint64(W.BYTE_BASE)),
                                        return_inverse=True, return_counts=True)
            out[hit] = frequent_counts[at[hit]] - own[inverse]
        return out

    word, pair = others(words), others(pairs)
    before = np.r_[0, word[:-1]][:len(word)]
    follows = (pairs != 0) & (pair > 0) & (before > 0)
    value = np.where(follows, np.log(np.maximum(pair, 1)) - np.log(np.maximum(before, 1)), np.log(np.maximum(word, 0.5)))
    return pa.RecordBatch.from_arrays([
        part["id"], pa.array(counts, pa.int64()),
        pa.array(np.bincount(doc_of, ~follows, len(counts)).astype(np.int64)),
        pa.array(np.bincount(doc_of, value, len(counts)))], ["id", "n_words", "n_backoff", "partial"])
