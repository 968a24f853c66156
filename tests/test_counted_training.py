"""Training on kinds of customers: equal rows are read once, with their number."""

from pyspark.sql import functions as F

from churnwise.plans import forest, full_tree, training


def _rows(spark):
    i = F.col("id")
    return spark.range(600).select(i.alias("customer_id"), (i % 3).cast("double").alias("a"), F.lit(0.1).alias("b"),
                                   F.when(i % 7 == 0, 1 - i % 2).otherwise(i % 2).cast("double").alias("label"))


def test_equal_training_rows_are_counted_once_per_fold(spark):
    kinds = training.folded_kinds(_rows(spark), ["a", "b"])
    assert kinds.count() == 3 * 2 * 3  # values of a, labels, folds
    assert kinds.agg(F.sum("rows")).first()[0] == 600


def test_counted_rows_teach_the_same_as_single_ones(spark):
    single = _rows(spark)
    counted = single.groupBy("a", "b", "label").agg(F.count("*").alias("rows"))
    x = F.array("a", "b").alias("x")
    trees = [full_tree.grow_full_tree(df.select(x, "label", *more)) for df, more in ((single, []), (counted, ["rows"]))]
    assert trees[0].share.tolist() == trees[1].share.tolist()

    forests = []
    for df, more in ((single, []), (counted, ["rows"])):
        rows = df.select(x, "label", F.lit(0).alias("fold"), *more)
        edges = forest.bin_edges(rows)
        forests += forest.grow_forests(forest.counted_blocks(rows, edges, 1), 2, 1, [forest.ALL], 5, 3)
    assert forests[0].share.tolist() == forests[1].share.tolist()
