"""Packing's table of words against the tokenizers library, on texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnwise.llm import packing
from churnwise.llm.bpe import VOCABULARY, read_vocabulary

PIECES = ["don't", "'s", "it's", "''S", "##'t", "a'#b", "<|endoftext|>", "<|ENDOFTEXT|>", "x<|startoftext|>y", "<|end", "É", "é", "é",
          "≠", ".”", "“Hi”", "ß", "ÿ×÷", "a×b", "µm", "ºª", "İ", "ΣΑΣ", "漢字", "🙂x", " ", "a b", "　", "\x85",
          "\x1c", "12.5e3", "٣4", "a|b", "|", "***", "Hello", "WORLD!!", "\x00", "​", "ﬁ", "Å", "Å", "K", " ", "\n\t", "\r", "\x0b"]


def _texts(n: int) -> list:
    rng = random.Random(12)
    letters = "abcdeABCDE'|<>.#1é×ÉΣ́  "
    texts = ["".join(rng.choices([*PIECES, *letters], k=rng.randrange(1, 30))) for _ in range(n)]
    return [None, "", " ", *texts, "word " * 5000, "x" * 3000]


@pytest.mark.parametrize("table_words", [400_000, 50])
def test_tokens_equal_the_library(table_words, monkeypatch):
    monkeypatch.setattr(packing, "TABLE_WORDS", table_words)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    table, texts = packing.TokenTable(read_vocabulary()), _texts(3000)
    for at in range(0, len(texts), 400):
        part = texts[at:at + 400]
        ids, sizes = table.encode(pa.array(part, pa.string()))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in part]
        got = np.split(ids, np.cumsum(sizes)[:-1])
        assert [(t, e) for t, e, g in zip(part, expected, got) if e != g.tolist()] == []
    assert len(table.words["hash"]) == len(np.unique(table.words["hash"]))
