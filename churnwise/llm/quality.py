"""Quality rules: text statistics judged by robust multivariate outlier distances.

Every text yields a few counts, and these a vector of transformed ratios: word length,
symbol density, repeated lines and repeated phrases. For every language and source, a
minimum-covariance-determinant estimate finds the centre and spread of the three quarters
of the documents that lie closest together, so junk can't shift what counts as normal. A
document far from its group's centre in Mahalanobis distance is rejected.

Everything is a DataFrame expression or aggregate. Groups are only ever averaged, so one
source may hold most of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import written

OTHER_SPACE = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each ratio, and the least standard deviation taken for it: clean text often shows none at
# all (no symbols, no repeated line), and then any slight difference would look extreme.
FEATURES = {
    "word_length": 0.08,
    "symbol_density": 0.06,
    "line_repeats": 0.10,
    "phrase_repeats": 0.12,
}
CORE_SHARE = 0.75
# Makes the covariance of the closest 75% of normal data in four dimensions unbiased.
CORE_SCALE = 1.487
CONCENTRATION_STEPS = 3
MAX_DISTANCE = 7.0
MIN_GROUP_ROWS = 50


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _with(hashes, lambda h: F.when(F.size(h) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(h[i], h[i + 1], h[i + 2]))))

    def covered(found: Column) -> Column:
        # Sorting numbers that carry hash and place brings equal windows together.
        bits = F.length(F.bin(F.size(found)))

        def shift(value: Column) -> Column:
            return F.call_function("shiftleft", value, bits)

        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0

        keyed = F.sort_array(F.transform(found, lambda h, i: shift(h).bitwiseOR(i.cast("bigint"))))
        repeated = _with(keyed, lambda k: F.filter(k, lambda x, i: ((i > 0) & same(x, F.get(k, i - 1)))
                                                   | ((i < F.size(k) - 1) & same(x, F.get(k, i + 1)))))
        places = F.transform(repeated, lambda x: x.bitwiseAND(shift(F.lit(1).cast("bigint")) - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    return _with(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0))
                 .otherwise(covered(found)))


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules use; null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), OTHER_SPACE, text)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def _ratios(s: DataFrame) -> DataFrame:
    """Add the transformed statistic vector; a text without words lies at zero."""
    words = F.greatest("n_words", F.lit(1))
    return s.withColumns({
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbol_density": F.sqrt(F.col("n_symbols") / words),
        "line_repeats": F.sqrt(F.col("n_dup_lines") / words),
        "phrase_repeats": F.sqrt(F.col("n_repeat_words") / words),
    })


def _triangle(moments: DataFrame) -> DataFrame:
    """From each cell's covariances ``c_i_j``, the Cholesky factor ``l_i_j``, row by row."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments


def _moments(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and factored covariance of every cell."""
    names, least = list(FEATURES), list(FEATURES.values())
    covariances = [(F.covar_pop(names[i], names[j]) * scale + F.lit(least[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
                   for i in range(len(names)) for j in range(i + 1)]
    means = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)]
    return _triangle(rows.groupBy("cell").agg(*means, *covariances))


def _with_distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its cell's centre."""
    joined = rows.join(moments, "cell", "left")
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.withColumn("distance2", sum((F.col(f"y_{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0))).select(
        *rows.columns, "distance2")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Judge every document by its text statistics.

    Returns one row for each input row: ``id_col``, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (fewer than 50
    words, or over half of them in repeated phrases), ``distance`` and ``kept``. Only
    documents that pass the base rule shape the estimates. Null and empty texts fail it.
    A null language or source forms a group like any other; groups of fewer than 50
    documents are judged by the estimate over all such groups together.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       text_statistics(F.col(text_col)).alias("s")).select("id", "lang", "source", "s.*")
    rows = written(rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "statistics")
    group = F.xxhash64(F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0")))
    large = (rows.where(~F.col("base_failed")).groupBy(group.alias("cell")).agg(F.count("*").alias("n"))
             .where(F.col("n") >= MIN_GROUP_ROWS).select("cell", F.lit(True).alias("large")))
    rows = _ratios(rows).withColumn("cell", group).join(large, "cell", "left").withColumn(
        "cell", F.when(F.col("large"), F.col("cell")).otherwise(0)).drop("large", "lang", "source")
    sound = rows.where(~F.col("base_failed"))

    names = list(FEATURES)
    middle = sound.groupBy("cell").agg(*[F.percentile_approx(n, 0.5).alias(f"m_{i}") for i, n in enumerate(names)])
    # Start from the medians and the least deviations; every step keeps the closest share.
    moments = middle.select("*", *[F.lit(FEATURES[names[i]] if i == j else 0.0).alias(f"l_{i}_{j}")
                                   for i in range(len(names)) for j in range(i + 1)])
    for _ in range(CONCENTRATION_STEPS):
        measured = _with_distance(sound, written(moments, "moments"))
        limits = measured.groupBy("cell").agg(F.percentile_approx("distance2", CORE_SHARE).alias("limit"))
        core = measured.join(limits, "cell").where(F.col("distance2") <= F.col("limit"))
        moments = _moments(core, CORE_SCALE)
    judged = _with_distance(rows, written(moments, "moments"))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", F.sqrt("distance2").alias("distance"),
                         (~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= max_distance ** 2)).alias("kept"))
