"""The corpus jobs' digests and held-out marks, on the smallest tables."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import queries
from churnwise.llm.bpe import VOCABULARY

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text or "" for r in queries.documents(spark, small).collect()}


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    return encoded, {i: library.decode(t, skip_special_tokens=False) for i, t in encoded.items()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_held_out_documents(spark, small, texts):
    for job, folds, fold in ((queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1)):
        rows = job(spark, small).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == fold for i in texts}
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_kept_words(spark, small, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    seen = Counter(tuple(w[at:at + 35]) for w in words.values() for at in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        kept = np.ones(len(w), bool)
        for at in range(len(w) - 34):
            if seen[tuple(w[at:at + 35])] > 1:
                kept[at:at + 35] = False
        expected[i] = (len(w), len(w) - int(kept.sum()), _sha(" ".join(itertools.compress(w, kept))))
    assert {r[0]: tuple(r[1:4]) for r in queries.passage_removal(spark, small).collect()} == expected


def test_token_digests(spark, small, ids):
    encoded, decoded = ids
    expected = {i: (len(t), _sha(" ".join(map(str, t))), _sha(decoded[i])) for i, t in encoded.items()}
    assert {r[0]: tuple(r[1:4]) for r in queries.token_round_trip(spark, small).collect()} == expected


def test_pieces_hold_every_token_once(spark, small, ids):
    filled: dict[int, list] = {}
    covered = Counter()
    for r in queries.packed_pieces(spark, small).collect():
        tokens = [*ids[0][r.doc_id], 2]
        piece = np.array(tokens[r.start:r.start + r.length], "<u4")
        assert r.length > 0 and r.doc_tokens == len(tokens) and r.ids_crc32 == zlib.crc32(piece.tobytes())
        covered[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(t) + 1 for i, t in ids[0].items()}
    for pieces in filled.values():
        assert [at for at, _ in sorted(pieces)] == [0, *itertools.accumulate(n for _, n in sorted(pieces))][:-1]
        assert sum(n for _, n in pieces) <= 4096
