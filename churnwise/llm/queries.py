"""Corpus jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.bpe import encode_and_decode
from churnwise.llm.exact_copies import exact_copies
from churnwise.llm.main_text import main_text
from churnwise.llm.near_copies import near_copies
from churnwise.llm.ngram_scores import score_documents
from churnwise.llm.packing import pack_sequences
from churnwise.llm.quality import judge_quality
from churnwise.llm.quality_ranking import learn_quality, score_quality
from churnwise.llm.ranked_search import rank_documents
from churnwise.llm.repeated_passages import remove_repeated_passages
from churnwise.llm.shards import assign_shards
from churnwise.llm.toxicity import fit_grammar, score_toxicity
from churnwise.llm.whitening import whiten

HELD_OUT_FOLDS = 5
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def corpus_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document against all others."""
    return score_documents(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    texts = main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column, folds: int = HELD_OUT_FOLDS, fold: int = 0) -> Column:
    """Whether a document is kept apart from fitting, one in ``folds`` by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar fitted on labelled documents that aren't held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    grammar = fit_grammar(docs, labels)
    return score_toxicity(docs, grammar).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeated passages cover, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z."""
    return exact_copies(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A byte-bounded shard for every document."""
    return assign_shards(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return judge_quality(documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of their decoded text."""
    return encode_and_decode(documents(spark, folder)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_sequences(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal word shingles."""
    return near_copies(documents(spark, folder))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold most of each benchmark item's terms."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the four leading components, in units of their deviation."""
    placed = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return placed.withColumn("deviation", F.col("deviation").try_cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from pairs of labelled documents that aren't held out."""
    docs, apart = documents(spark, folder), held_out(F.col("doc_id"), QUALITY_FOLDS, QUALITY_HELD_OUT)
    ranking = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~apart))
    return score_quality(docs, ranking).select("doc_id", apart.alias("held_out"), "score", "predicted")
