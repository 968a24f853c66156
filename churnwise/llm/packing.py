"""Packing of token streams into fixed-length training sequences: concatenate and cut.

All documents form one long stream of token ids, each document closed by an end token.
The first pass writes every document's ids and their place within the task that made
them; the tasks' totals, summed in order, then give every document its place in the
stream. The second pass cuts the stream at every multiple of the sequence length and
records which piece of which document lies where. No sequence but the last has padding.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm import words as W
from churnwise.llm.bpe import byte_letters, read_vocabulary
from churnwise.llm.storage import written

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
CHUNK_BYTES = 4 << 20
TABLE_WORDS = 400_000


def _kinds() -> np.ndarray:
    """Letters 1, digits 2, other characters 3. Apostrophes and bars may join what they touch
    ("'s", "<|endoftext|>"), and non-ASCII bytes aren't told apart here: 0."""
    kinds = np.full(256, 3, np.int8)
    kinds[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
    kinds[list(b"0123456789")] = 2
    kinds[[*b"'|", *range(128, 256)]] = 0
    return kinds


KINDS = _kinds()


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer surely begins a new word: between letters, digits and other characters."""
    kind = KINDS[data]
    # The letters from U+00C0 to U+00FF: a byte 0xC3 and one more, but for the signs of times and division.
    lead = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[lead] = kind[lead + 1] = 1
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    return cut


class TokenTable:
    """Token ids of the words seen lately, as flat arrays sorted by the words' hashes.

    Texts are cut where the tokenizer begins a new word whatever surrounds it, so the ids of a
    text are those of its words. The ``tokenizers`` library encodes each new word once. Of a
    full table the half used longest ago is forgotten, so it takes some 30 MB at most.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.ids = np.zeros(0, np.uint32)
        self.words = {"hash": np.zeros(0, np.uint64), "at": np.zeros(0, np.int64), "size": np.zeros(0, np.int64),
                      "used": np.zeros(0, np.int64)}
        self.clock = 0
        self.letters = dict(enumerate(byte_letters()))

    def _add(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded: list = [None] * len(texts)
        rest = []
        for i, text in enumerate(texts):
            if text.isalpha() and max(text) <= "\xff":  # the model alone gives the same, and sooner
                letters = text.lower() if text.isascii() else text.lower().encode().decode("latin-1").translate(self.letters)
                encoded[i] = [t.id for t in self.tokenizer.model.tokenize(letters)]
            else:
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            encoded[i] = e.ids
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        more = {"hash": hashes, "at": len(self.ids) + np.cumsum(size) - size, "size": size,
                "used": np.full(len(size), self.clock)}
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())))
        joined = {k: np.append(v, more[k]) for k, v in self.words.items()}
        order = np.argsort(joined["hash"])
        self.words = {k: v[order] for k, v in joined.items()}

    def _forget(self) -> None:
        recent = self.words["used"] > np.median(self.words["used"])
        self.words = {k: v[recent] for k, v in self.words.items()}
        self.ids = self.ids[runs(self.words["at"], self.words["size"])]
        self.words["at"] = np.cumsum(self.words["size"]) - self.words["size"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and the number of ids of each row."""
        data, _ = W.text_buffers(texts)
        parts = list(W.hashed_words(texts, cuts=_cuts))
        hashes, begins, ends, counts = map(np.concatenate, zip(*parts))
        self.clock += 1
        if len(self.words["hash"]) > TABLE_WORDS:
            self._forget()
        code, different = pd.factorize(hashes)
        first = np.zeros(len(different), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        new = first[self._find(different) < 0]
        if len(new):
            self._add(hashes[new], [data[a:b].tobytes().decode() for a, b in zip(begins[new].tolist(), ends[new].tolist())])
        place = self._find(different)
        self.words["used"][place] = self.clock
        size = self.words["size"][place][code]
        upto = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(counts))]
        return self.ids[runs(self.words["at"][place][code], size)], np.diff(upto)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the table, or -1."""
        known = self.words["hash"]
        if not len(known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, at, -1)


def runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...`` for ``size`` places each, one run after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


@lru_cache(maxsize=1)
def token_table(vocabulary: str) -> TokenTable:
    """One table for each Python worker, so that its tasks share the words it has learnt."""
    return TokenTable(vocabulary)


def _token_stream(docs: DataFrame, id_col: str, text_col: str, end_token: int, vocabulary: str) -> DataFrame:
    """Each document's ids (little-endian 32-bit) with its task and the tokens before it there."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        table, task, before = token_table(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                ids, sizes = table.encode(part["text"])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_token).astype("<u4"), sizes + 1
                ends = np.cumsum(sizes)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array(np.full(len(part), task, np.int32)), pa.array(before + ends - sizes),
                    pa.array(sizes), tokens], ["id", "task", "before", "doc_tokens", "tokens"])
                before += int(ends[-1])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, task int, before long, doc_tokens long, tokens binary"))


def pack_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   vocabulary: str | None = None) -> DataFrame:
    """Cut the concatenated documents into sequences of ``sequence_tokens`` ids.

    Returns one row for each piece of a document in a sequence: ``id_col``, ``start`` (the
    document's ids before the piece), ``length``, ``tokens`` (the piece's ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    piece's place in the sequence). Null and empty texts consist of the end token alone;
    documents longer than a sequence run on through several; repeated rows are packed each
    for itself.
    """
    stream = written(_token_stream(docs, id_col, text_col, end_token, vocabulary or read_vocabulary()), "tokens")
    totals = stream.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    # One row for each task of the first pass, so this window and the broadcast stay small.
    places = totals.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("task_at"))
    size = F.lit(sequence_tokens)
    at = F.col("task_at") + F.col("before")
    last = at + F.col("doc_tokens") - 1
    cut = (stream.join(F.broadcast(places), "task")
           .withColumn("at", at)
           .withColumn("sequence_id", F.explode(F.sequence(F.floor(at / size), F.floor(last / size))))
           .withColumn("start", F.greatest(F.col("sequence_id") * size - F.col("at"), F.lit(0)))
           .withColumn("length", F.least((F.col("sequence_id") + 1) * size - F.col("at"), F.col("doc_tokens"))
                       - F.col("start")))
    return cut.select(
        F.col("id").alias(id_col), "start", "length",
        F.substring("tokens", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("tokens"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("start") - F.col("sequence_id") * size).alias("offset"))
