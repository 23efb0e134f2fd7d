"""One job per operator over the tables of a folder: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (licenses, markov, near, neighbours, packing, pages, pieces, quality, ranking, repeats, token_counts,
                        toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: its key's checksum modulo the number of folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with its host's reputation."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality.judge_documents(docs, carry=["doc_id", "source"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate")


def toxicity_training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out fold."""
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(labels, "doc_id").where(fold("doc_id", 4) != 2).select(
        F.col("doc_id").alias("key"), "text", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a machine trained on the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(toxicity_training_rows(docs, table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "row.doc_id", (fold("row.doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates on three-word runs, at 0.85 or more."""
    found = near.near_duplicates(table(spark, folder, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    found = repeats.cut_repeats(table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces that fill sequences of 4096 tokens with related texts."""
    found = packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), carry=["doc_id"])
    return found.select("row.doc_id", *packing.PIECES)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of the documents outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = markov.learn_language(docs.where(fold("doc_id", 7) != 2))
    return markov.score_language(docs, model, carry=["doc_id"]).select(
        "row.doc_id", (fold("row.doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_text(table(spark, folder, "pages"), carry=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    found = pieces.sample_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), carry=["doc_id"])
    return found.select("row.doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
                        "lossless")


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical digest of every document, and the licence whose text it is."""
    found = licenses.match_licenses(table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", "digest", "license")


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2048 tokens."""
    found = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), carry=["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
    return found.select("query.item_id", "rank", F.col("id").alias("doc_id"), "score")
