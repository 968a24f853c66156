"""Ranked search against a plain scoring of every query and document, on rows made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from churnwise.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def _ranked(docs, queries, top):
    terms = [(i, _terms(t)) for i, t in docs]
    terms = [(i, t, collections.Counter(t)) for i, t in terms if t]
    n_docs, length = len(terms), sum(len(t) for _, t, _ in terms)
    df = collections.Counter(w for _, _, c in terms for w in c)
    rows = set()
    for query, text in set(queries):
        scores = []
        for doc, t, often in terms:
            m = 50 + 50 * len(t) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (1_000_000_000 * often[w] // (1000 * often[w] + 20 * m)) for w in set(_terms(text)) if often[w])
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        rows |= {(query, rank, None if doc == math.inf else doc, -score)
                 for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "The", "of", "É", "é", "Straße", "x1", "don't", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(300)]
    docs += [(i + 300, docs[7][1]) for i in range(30)]  # more equal scores than places
    docs += [(400, None), (401, ""), (402, " .,!\n"), (403, "the " * 5000 + "w1"), (None, docs[7][1]), (405, "a\x00b_c")]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(40)]
    queries += [(50, None), (51, ""), (52, "unknown"), queries[0], (3, "w1 w2"), (None, "w3"), (53, docs[7][1]), (54, "B c")]
    return docs, queries


@pytest.mark.parametrize("block", [1000, 9])
def test_ranks_equal_a_plain_scoring(spark, texts, block, monkeypatch):
    monkeypatch.setattr(search, "CELLS", 2000)  # many small slices
    docs, queries = texts
    # The last columns have names that the operator uses inside.
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, query int, score string")
    asked = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id long, text string, doc int")
    got = search.rank_documents(rows.repartition(7), asked, top=10, block_queries=block).collect()
    assert {tuple(r) for r in got} == _ranked(docs, queries, 10)
    assert len(got) == len({tuple(r) for r in got})


def test_empty_tables_find_nothing(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    asked = spark.createDataFrame(texts[1], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), asked).count() == 0
    assert search.rank_documents(docs, asked.limit(0)).count() == 0


def test_shared_sums_save_additions_and_add_up():
    rng = np.random.default_rng(1)
    queries = [sorted(set((rng.zipf(1.3, 40) % 500).tolist())) for _ in range(60)] + [list(range(300)), [4]]
    plan = search.mine_shared_sums(queries, 500)
    scores = rng.integers(0, 1000, (500, 3))
    sums = np.zeros((plan.width, 3), np.int64)
    sums[:500] = scores
    assert (plan.evaluate(sums) == [scores[q].sum(axis=0) for q in queries]).all()
    assert plan.additions() < 0.8 * sum(len(q) - 1 for q in queries)


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(search, "SLICE_BYTES", 10)
    text = "Ab cdefghijklmnop, É1 " * 20
    assert [t.decode() for part in search.terms_of(text.encode()) for t in part] == _terms(text)
