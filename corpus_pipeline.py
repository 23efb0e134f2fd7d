"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept, as written to the shared folder,
and its decisions take effect: toxic documents go, then those that fail the
quality rules, then all but one of each group of near copies; passages that an
earlier document holds are cut out, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import jobs, near, packing, quality, repeats, toxicity
from tarmac.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity machine, trained on the labelled ones, lets pass."""
    model = toxicity.learn_toxicity(jobs.toxicity_training_rows(docs, jobs.table(spark, sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; none that loses all its words."""
    found = repeats.cut_repeats(docs, layout=True).where("n_words = 0 OR n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text").cast("long"))
               .otherwise(F.col("row.n_chars"))}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents that fill training sequences."""
    found = packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), carry=["doc_id"])
    return found.select("row.doc_id", *packing.PIECES)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
