import random

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_copies_link_from_four_fifths_on(spark, small):
    words = [f"w{i}" for i in range(104)]
    other = words[:94] + [f"v{i}" for i in range(10)]  # 90 of 110 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, small).collect()] == [1]


def test_repeated_rows_and_null_ids_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    # Made-up texts: plain ones, and one of symbols that the quality rules reject.
    plain = [" ".join(f"word{rng.randrange(1000)}" for _ in range(80)) for _ in range(100)]
    junk = " ".join(f"x{i}###" for i in range(80))
    rows = [(i, text) for i, text in enumerate(plain[:-2])] + [(5, plain[5]), (7, plain[-2]), (None, plain[-1]), (None, junk)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    expected = [*enumerate(plain[:-2]), (7, plain[-2]), (None, plain[-1])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(expected, key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    assert sorted((r.doc_id for r in packed.collect()), key=str) == sorted((i for i, _ in expected), key=str)


def test_any_extra_columns_pass_through(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(1, text, "en", "s", 1, 2, {"a": 1}), (2, text, "en", "s", 1, 2, None), (3, text.upper(), None, None, 1, 2, {})],
                                 "doc_id long, text string, lang string, source string, row_key int, kept int, more map<string,int>")
    got = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and [r.doc_id for r in got.collect()] == [3]
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), str(tmp_path)).count() == 0
