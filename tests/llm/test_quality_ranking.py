"""Quality scores learned from preferences: held-out accuracy and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwise.llm import queries, quality_ranking

SCHEMA = "doc_id long, text string, label string, statistics int"


@pytest.fixture(scope="module")
def made_up(spark):
    """Plain sentences and three kinds of junk, made up for the test, with some labels missing."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        text = " ".join(rng.choices(words, k=rng.randrange(20, 80))) + "."
        junk = i % 5 == 0
        if junk:
            text = [text.upper() + "!!", text.replace(" ", "### "), (text.split()[0] + " ") * 40][i // 5 % 3]
        rows.append((i, text, "x", 1))
        labels.append((i, None if i % 11 == 0 else int(not junk)))
    rows += [(None, "no id", "x", 1), (900, None, "x", 1), (901, "", "x", 1), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (None, 0), (5000, 1)], "doc_id long, quality int")


def test_learns_what_junk_looks_like(made_up):
    docs, labels = made_up
    ranking = quality_ranking.learn_quality(docs, labels.where("doc_id % 7 != 1 OR doc_id IS NULL"))
    got = quality_ranking.score_quality(docs, ranking).collect()
    assert len(got) == 605 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [(r.predicted, int(r.doc_id % 5 > 0)) for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 7 == 1]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert len({r.score for r in got if r.doc_id in (900, 901)}) == 1 and len({r.score for r in got if r.doc_id == 3}) == 1


def test_empty_tables_and_single_labels(made_up):
    docs, labels = made_up
    unlearned = quality_ranking.learn_quality(docs, labels.limit(0))
    assert quality_ranking.score_quality(docs.limit(0), unlearned).count() == 0
    for only, predicted in ((1, 1), (0, 0)):
        ranking = quality_ranking.learn_quality(docs, labels.where(f"quality = {only}"))
        assert {r.predicted for r in quality_ranking.score_quality(docs, ranking).collect()} == {predicted}


def test_every_labelled_document_counts(spark):
    """One row in 500 has the label 0; only these say that the second statistic matters."""
    def rows(n):
        rare = F.col("id") % 500 == 0
        values = [F.col("id") % 7, F.when(rare, 0).otherwise(1), *[F.lit(0)] * (quality_ranking.N_STATISTICS - 2)]
        return spark.range(n).select("id", F.when(rare, 0.0).otherwise(1.0).alias("label"), F.array(*values).cast("array<double>").alias("statistics"))

    sizes = {0.0: 12, 1.0: 5_988}
    blocks = quality_ranking._blocks(rows(6_000), sizes, 300).collect()
    tables = [np.frombuffer(b.rows).reshape(-1, quality_ranking.N_STATISTICS + 1) for b in blocks]
    assert len(blocks) == 20 and sum((t[:, -1] == 1).sum() for t in tables) == 5_988
    assert all((t[:, -1] == 0).sum() == 12 for t in tables)
    ranking = quality_ranking.fit_ranking(rows(6_000), block_rows=300)
    good, bad = np.eye(quality_ranking.N_STATISTICS)[1], np.zeros(quality_ranking.N_STATISTICS)
    assert ranking.score(good) > 0.5 > ranking.score(bad)


def test_statistics_do_not_depend_on_neighbouring_rows():
    texts = ["One two two", None, "", "É é | #", "a\nb\nc", "two"]
    whole = quality_ranking.text_statistics(pa.array(texts))
    alone = np.concatenate([quality_ranking.text_statistics(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(whole, alone)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [r for r in queries.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(got) > 90 and sum(r.predicted == labels[r.doc_id] for r in got) >= 0.97 * len(got)
