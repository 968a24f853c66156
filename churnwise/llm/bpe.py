"""Byte-pair encoding and decoding of whole text columns by speculation and checks.

Distinct words are encoded once per batch. Greedy longest match proposes the tokens of
each new word. A proposal is the true encoding exactly when every pair of neighbouring
tokens is compatible, that is, when merging the two tokens' text gives the same two
tokens back; all new pairs of a batch are tested together on numpy arrays. Only words
with an incompatible pair go through exact merging in rank order.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library:
byte-level BPE with an end-of-word suffix, lower-cased NFC text, no decoder.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
import re
import struct
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm import words as W

VOCABULARY = "word_bpe_49k.json"
CHUNK_BYTES = 4 << 20
CACHE_WORDS = 250_000
SHORT_WORD = 64
NO_MERGE = 1 << 40
ODD_SPACE = re.compile(r"[\x1c-\x1f]")  # white space to Python, not to Unicode


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default the file in the folder TOKENIZER_DIR names.

    It is read once where the job starts and travels with the tasks, so executors need
    no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def _classes() -> dict[str, str]:
    """Character ranges of letters and numbers, for patterns that name Unicode classes."""
    ranges: dict[str, list[list[int]]] = {"L": [], "N": []}
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))[0]
        if kind in ranges:
            if ranges[kind] and ranges[kind][-1][1] == c - 1:
                ranges[kind][-1][1] = c
            else:
                ranges[kind].append([c, c])
    return {k: "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in v) for k, v in ranges.items()}


def _compiled(pattern: str) -> re.Pattern:
    for kind, ranges in _classes().items():
        pattern = pattern.replace(f"[\\p{{{kind}}}]", f"[{ranges}]").replace(f"\\p{{{kind}}}", ranges)
    return re.compile(pattern)


class WordEncoder:
    """Encodes white-space separated chunks of text; keeps what it has encoded."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pieces = _compiled(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(
            r"\s", r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
        self.letters = dict(enumerate(byte_letters()))
        n = max(self.ids.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in merges], np.int64)
        right = np.array([self.ids[b] for _, b in merges], np.int64)
        made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        # Rank of the merge that makes a token (-1: a single byte), and the token's halves.
        self.rank = np.full(n, -1, np.int64)
        self.rank[made] = np.arange(len(merges))
        self.left, self.right = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.left[made], self.right[made] = left, right
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merge = {pair: r for r, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.made = made.tolist()
        self.starts: dict[str, int] = {}  # every start of a token: the token, or -1
        for token in self.ids:
            for n in range(1, len(token.removesuffix(self.end)) + 1):
                self.starts.setdefault(token[:n], self.ids.get(token[:n], -1))
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, bytes] = {}

    def pairs_compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the text of tokens ``a`` and ``b`` side by side encodes as just these two.

        Undo the two tokens' merges, latest first. The pair breaks if at any point the
        symbols that touch would merge with each other before the merge undone last.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), 1 << 40)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            at = np.minimum(np.searchsorted(self.pair_keys, x << 32 | y), len(self.pair_keys) - 1)
            joined = (self.pair_keys[at] == x << 32 | y) & (self.pair_ranks[at] < limit[live])
            good[live[joined]] = False
            undo_left = self.rank[x] > self.rank[y]
            # Of equal merges the one further left happens first.
            limit[live] = np.where(undo_left, self.rank[x], self.rank[y] + 1)
            a[live] = np.where(undo_left, self.right[x], x)
            b[live] = np.where(undo_left, y, self.left[y])
            live = live[~joined & (np.maximum(self.rank[x], self.rank[y]) >= 0)]
        return good

    def propose(self, word: str) -> tuple[int, ...]:
        """Greedy longest match from the left."""
        starts, last, out, at = self.starts.get, len(word) - 1, [], 0
        while True:
            token, stop, i = -1, at, at + 1
            while (found := starts(word[at:i])) is not None:
                if i > last:
                    if (whole := self.ids.get(word[at:] + self.end)) is not None:
                        return (*out, whole)
                    break
                if found >= 0:
                    token, stop = found, i
                i += 1
            out.append(token)
            at = stop

    def merged(self, word: str) -> tuple[int, ...]:
        """Exact byte-pair merging, lowest rank first, leftmost of equal ranks first."""
        symbols = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        if len(symbols) > SHORT_WORD:
            return self._merged_long(symbols)
        rank_of = self.merge.get
        ranks = [rank_of(p, NO_MERGE) for p in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            symbols[i:i + 2] = [self.made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((symbols[i - 1], symbols[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((symbols[i], symbols[i + 1]), NO_MERGE)
        return tuple(symbols)

    def _merged_long(self, symbols: list[int]) -> tuple[int, ...]:
        """The same with a queue and a linked list, for words of any length."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := self.merge.get(p)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.made[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := self.merge.get(p := (symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(queue, (r, k, *p))
        return tuple(s for s in symbols if s >= 0)

    def encode_words(self, words: list[str]) -> None:
        """Add the tokens of new words to ``words``: propose, verify, merge what fails."""
        proposals = [self.propose(w) for w in words]
        fresh = {p for ids in proposals for p in zip(ids, ids[1:])} - self.compatible.keys()
        if fresh:
            pairs = np.array(list(fresh), np.int64)
            good = self.pairs_compatible(pairs[:, 0], pairs[:, 1])
            self.compatible.update(zip(map(tuple, pairs.tolist()), good.tolist()))
        for word, ids in zip(words, proposals):
            self.words[word] = ids if all(map(self.compatible.__getitem__, zip(ids, ids[1:]))) else self.merged(word)

    def _pieces(self, chunk: str) -> list[str | int]:
        """Words (in byte letters) and special tokens (as ids) of a piece of raw text."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        out: list[str | int] = []
        for part in self.specials.split(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            elif part.isascii():
                out += self._in_letters(self.pieces.findall(part.lower()))
            else:
                # Lower-casing goes letter by letter here: a final sigma is like any other.
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                out += self._in_letters([part] if part.isalpha() else self.pieces.findall(part))
        return out

    def _in_letters(self, pieces: list[str]) -> list[str]:
        return [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self.letters)
                for p in pieces]

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks of text that are new."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        if len(self.compatible) > 4 * CACHE_WORDS:
            self.compatible.clear()
        gc.disable()  # nothing below makes reference cycles, and the tables are large to search
        parts = {c: self._pieces(c) for c in chunks - self.known.keys()}
        self.encode_words(list({p for ps in parts.values() for p in ps if isinstance(p, str)} - self.words.keys()))
        for chunk, pieces in parts.items():
            ids = self.words[pieces[0]] if len(pieces) == 1 and isinstance(pieces[0], str) else [
                i for p in pieces for i in ((p,) if isinstance(p, int) else self.words[p])]
            self.known[chunk] = struct.pack(f"{len(ids)}I", *ids)
        gc.enable()

    def split(self, text: str) -> list[str]:
        """Chunks that can be encoded one by one."""
        return [text] if ODD_SPACE.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        chunks = [self.split(t) for t in texts]
        self.learn(set().union(*chunks))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.uint32) for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by one space, special ones included: what a file without a decoder asks for."""
        return " ".join(map(self.text.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, so that its tasks share the words it has learnt."""
    return WordEncoder(vocabulary)


def encode_batches(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, columns, schema: str) -> DataFrame:
    """Run ``columns(encoder, ids, texts) -> record batch`` over slices of the documents.

    ``ids`` is an Arrow array and ``texts`` a list of strings; a null text is empty.
    """
    def run(batches):
        encoder = encoder_of(vocabulary)
        for batch in batches:
            _, offsets = W.text_buffers(batch["text"])
            for start, stop in W.slices(offsets, CHUNK_BYTES):
                part = batch.slice(start, stop - start)
                yield columns(encoder, part["id"], part["text"].fill_null("").to_pylist())

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema))


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Returns ``id_col``, ``token_ids`` (array of int) and ``decoded`` (string). Null and
    empty texts have no tokens and decode to an empty string. Strings of special tokens in
    a text become those tokens.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def columns(encoder, ids, texts):
        tokens = encoder.encode(texts)
        offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            ids, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens).astype(np.int32))),
            pa.array([encoder.decode(t) for t in tokens], pa.string())], ["id", "token_ids", "decoded"])

    return (encode_batches(docs, id_col, text_col, vocabulary or read_vocabulary(), columns,
                           f"id {kind}, token_ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))
