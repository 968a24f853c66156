"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. The hashes are
shuffled by hash and counted, and each document learns which of its windows start
anywhere else. Overlapping repeated windows merge into maximal intervals, and the words
in these intervals are removed.

What is shuffled: one row for each pair of text chunk and hash bucket, which packs the
chunk's window hashes of that bucket (7 bytes a window; together with the bucket's
number, drawn from a second hash, a window is told apart by 56 + log2(buckets) bits).
A hash seen several times in one chunk is settled there and sent on once, so a passage
that a third of all documents share costs one entry a chunk, not one a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.llm import words as W
from churnwise.llm.answers import meet, parts_of
from churnwise.llm.storage import partitions

WINDOW_WORDS = 35
CHUNK_BYTES = 8 << 20
HASH_BYTES = 7
HASH_MASK = np.uint64((1 << (8 * HASH_BYTES)) - 1)


def _pack(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].reshape(-1)


def _unpack(data) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, :HASH_BYTES] = raw
    return full.reshape(-1).view(np.uint64)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive pieces of ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal neighbours."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    return starts, np.diff(np.r_[starts, len(values)])


def _chunk_rows(marks: np.ndarray, texts: pa.Array, window: int, buckets: int) -> pa.RecordBatch | None:
    """The rows that one chunk of documents sends to the buckets."""
    words, counts = W.word_hashes(texts)
    at, row = W.windows_of_rows(counts, window)
    if not len(at):
        return None
    hashes = W.window_hashes(words, window)[at] & HASH_MASK
    bucket = (W.window_hashes(words, window, W.WINDOW_BASES[1])[at] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    starts, sizes = _runs(hashes[order])
    shared = np.zeros(len(hashes), bool)
    shared[order] = np.repeat(sizes > 1, sizes)
    single = np.flatnonzero(~shared)
    single = single[np.argsort(bucket[single], kind="stable")]  # by bucket, documents in order
    speakers = order[starts[sizes > 1]]  # one window for each hash that the chunk repeats
    speakers = speakers[np.argsort(bucket[speakers], kind="stable")]
    edges = np.arange(buckets + 1)
    lo, speak = np.searchsorted(bucket[single], edges), np.searchsorted(bucket[speakers], edges)

    doc_starts, doc_sizes = _runs(bucket[single] * len(counts) + row[single])
    docs_at = np.searchsorted(doc_starts, lo)
    known = np.flatnonzero(shared)
    known_starts, known_sizes = _runs(row[known])
    spread = int(hashes[0] % np.uint64(buckets))
    owners = np.r_[row[single][doc_starts], row[known][known_starts]]
    doc_offsets = np.r_[docs_at, len(owners)].astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(np.r_[np.arange(buckets), spread].astype(np.int32)),
        pa.array(np.r_[np.zeros(buckets, bool), True]),
        pa.ListArray.from_arrays(doc_offsets, pa.array(marks[owners])),
        pa.ListArray.from_arrays(doc_offsets, pa.array(np.r_[doc_sizes, known_sizes].astype(np.int32))),
        _binary(np.r_[_pack(hashes[single]), _pack(hashes[known])],
                HASH_BYTES * np.r_[np.diff(lo), len(known)]),
        _binary(_pack(hashes[speakers]), HASH_BYTES * np.r_[np.diff(speak), 0]),
    ], ["bucket", "settled", "marks", "sizes", "hashes", "repeated"])


def _repeats_of_bucket(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the hashes of one bucket; tell every document which of its own are repeated."""
    marks, hashes, settled, repeated, bucket = [], [], [], [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for i in range(batch.num_rows):
            bucket = batch["bucket"][i].as_py()
            marks.append(np.repeat(batch["marks"][i].values.to_numpy(), batch["sizes"][i].values.to_numpy()))
            hashes.append(_unpack(batch["hashes"][i].as_buffer()))
            settled.append(np.full(len(hashes[-1]), batch["settled"][i].as_py()))
            repeated.append(_unpack(batch["repeated"][i].as_buffer()))
    if not hashes:
        return
    marks, own, found = np.concatenate(marks), np.concatenate(hashes), np.concatenate(settled)
    asked = np.flatnonzero(~found)
    everything = np.concatenate([own[asked], *repeated])
    order = np.argsort(everything, kind="stable")
    _, run = _runs(everything[order])
    again = np.zeros(len(everything), bool)
    again[order] = np.repeat(run > 1, run)
    found[asked] = again[:len(asked)]
    marks, own = marks[found], own[found]
    order = np.argsort(parts_of(marks, parts), kind="stable")
    marks, own = marks[order], own[order]
    edges = np.searchsorted(parts_of(marks, parts), np.arange(parts + 1))
    starts, sizes = _runs(marks)
    docs_at = np.searchsorted(starts, edges).astype(np.int32)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, bucket, np.int32)),
        pa.ListArray.from_arrays(docs_at, pa.array(marks[starts])),
        pa.ListArray.from_arrays(docs_at, pa.array(sizes.astype(np.int32))),
        _binary(_pack(own), HASH_BYTES * np.diff(edges))], ["part", "bucket", "marks", "sizes", "hashes"])


def _by_document(answers: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All repeated hashes that a part's documents were told, sorted by document."""
    marks, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in answers:
        for i in range(batch.num_rows):
            marks.append(np.repeat(batch["marks"][i].values.to_numpy(), batch["sizes"][i].values.to_numpy()))
            hashes.append(_unpack(batch["hashes"][i].as_buffer()))
    marks, hashes = np.concatenate(marks), np.concatenate(hashes)
    order = np.argsort(marks, kind="stable")
    return marks[order], hashes[order]


def _spans(texts: pa.Array, marks: np.ndarray, repeats: tuple[np.ndarray, np.ndarray], window: int):
    """For every text: its number of words and the merged word intervals to remove."""
    words, counts = W.word_hashes(texts)
    at, row = W.windows_of_rows(counts, window)
    hashes = W.window_hashes(words, window)[at] & HASH_MASK if len(at) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(row, np.arange(len(counts) + 1))
    begins, ends = np.searchsorted(repeats[0], marks, "left"), np.searchsorted(repeats[0], marks, "right")
    for i, n in enumerate(counts):
        starts = np.zeros(0, np.int64)
        if begins[i] < ends[i]:
            known = np.unique(repeats[1][begins[i]:ends[i]])
            own = hashes[bounds[i]:bounds[i + 1]]
            near = np.minimum(np.searchsorted(known, own), len(known) - 1)
            starts = np.flatnonzero(known[near] == own)
        cut = np.flatnonzero(np.diff(starts) > window) + 1  # windows that touch merge
        yield int(n), np.r_[starts[:1], starts[cut]], np.r_[starts[cut - 1], starts[-1:]] + window


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, carry: list[str] | None = None) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    Returns one row for each input row: ``id_col``, ``n_words``, ``n_removed``, ``spans``
    (start and end of each removed interval, in words) and ``kept_text`` (the words left,
    joined by one space). All occurrences go, the first one too. Null and empty texts have
    no words and an empty ``kept_text``; a text shorter than the window stays whole;
    repeated rows remove each other's windows; rows with a null id are handled like others.
    The columns named in ``carry`` come along in the struct ``carried``.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.struct(*[docs[c] for c in carry]).alias("carried") if carry else F.lit(0).alias("carried"),
                       F.xxhash64(id_col).alias("mark"))  # what two ids of one mark are told holds for both
    buckets = partitions(docs)

    def send(batches):
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                out = _chunk_rows(part["mark"].to_numpy(), part["text"], window, buckets)
                if out is not None:
                    yield out

    sent = docs.select("mark", "text").mapInArrow(
        send, "bucket int, settled boolean, marks array<long>, sizes array<int>, hashes binary, repeated binary")

    def count(batches):
        return _repeats_of_bucket(batches, buckets)

    answers = sent.repartitionById(buckets, "bucket").mapInArrow(
        count, "part int, bucket int, marks array<long>, sizes array<int>, hashes binary")

    def cut(repeats, batch):
        _, offsets = W.text_buffers(batch["text"])
        for start, stop in W.slices(offsets, CHUNK_BYTES):
            yield _kept(batch.slice(start, stop - start), repeats, window)

    schema = (T.StructType().add("id", docs.schema["id"].dataType).add("carried", docs.schema["carried"].dataType)
              .add("n_words", "long").add("n_removed", "long")
              .add("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
              .add("kept_text", "string"))
    result = meet(docs, answers, buckets, _by_document, cut, schema).withColumnRenamed("id", id_col)
    return result if carry else result.drop("carried")


def _kept(part: pa.RecordBatch, repeats: tuple[np.ndarray, np.ndarray], window: int) -> pa.RecordBatch:
    n_words, removed, spans, kept = [], [], [], []
    texts = part["text"].cast(pa.large_binary()).fill_null(b"")
    for text, (n, starts, ends) in zip(texts, _spans(part["text"], part["mark"].to_numpy(), repeats, window)):
        words = text.as_py().split()
        left, at = [], 0
        for a, b in zip(starts.tolist(), ends.tolist()):
            left += words[at:a]
            at = b
        left += words[at:]
        n_words.append(n)
        removed.append(n - len(left))
        spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        kept.append(b" ".join(left))
    return pa.RecordBatch.from_arrays([
        part["id"], part["carried"], pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        pa.array(kept, pa.binary()).cast(pa.string())], ["id", "carried", "n_words", "n_removed", "spans", "kept_text"])
