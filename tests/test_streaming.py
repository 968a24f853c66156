"""Streams equal their batch jobs, across micro-batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.plans import training
from churnwise.schemas import SCORE_REQUESTS


def _stage_arrivals(spark, folder, parts):
    """Write the request log as ``parts`` files in arrival order; returns the folder and files."""
    requests = spark.read.parquet(f"{folder}/score_requests.parquet")
    ordered = requests.withColumn("__s", F.col("received_at").cast("timestamp").cast("double"))
    cuts = ordered.approxQuantile("__s", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    staged = tempfile.mkdtemp(prefix="churnwise-arrivals-")
    files = []
    for i in range(parts):
        part = ordered.where((F.col("__s") > edges[i]) & (F.col("__s") <= edges[i + 1])).drop("__s")
        path = os.path.join(staged, f"part{i}")
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def model(spark, small):
    clean = catalog.clean_features(spark, small)
    data = training.with_label(clean)
    return training.scaled_pipeline(training.feature_list(clean),
                                    training.logistic_regression(data.count())).fit(data)


def _copy_into(spark, src, dest, name):
    spark.read.schema(SCORE_REQUESTS).parquet(src).coalesce(1).write.parquet(os.path.join(dest, name))


def test_batch_scoring_with_saved_model(spark, small, model):
    path = tempfile.mkdtemp(prefix="churnwise-saved-")
    model.write().overwrite().save(f"{path}/pipeline")
    scores = catalog.score_requests_batch(spark, small, model_path=path)
    rows = scores.collect()
    assert len(rows) == len({r.request_id for r in rows})
    accepted = [r for r in rows if r.accepted]
    assert accepted and all(0.0 <= r.probability <= 1.0 and r.risk_tier for r in accepted)
    assert all(r.probability is None for r in rows if not r.accepted)
    with pytest.raises(FileNotFoundError):
        catalog.score_requests_batch(spark, small, model_path=path + "-missing")


def test_a_table_of_several_files_streams_whole(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/score_requests.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/score_requests.parquet")
    logs = [{r.request_id for r in catalog.prediction_log(spark, folder).collect()} for folder in (small, str(tmp_path))]
    assert logs[0] and logs[0] == logs[1]
