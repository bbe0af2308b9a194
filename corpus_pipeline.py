"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns what the next one works on. The
last returns the place of every piece of text in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm import exact_dedup, near_copies, packing, quality
from flintwork.llm.storage import numbered, stored, vocabulary_file
from flintwork.session import read_table

# Documents whose probability of good quality is lower are rejected.
ACCEPTED = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labelled ones among ``docs``.

    Each row is judged by its own text, also where a ``doc_id`` is missing or repeats.
    """
    model = quality.learn(docs, read_table(spark, folder, "labels"))
    rows = numbered(docs)
    rejected = stored(quality.score_texts(rows.select(F.col("__row").alias("doc_id"), "text"), model)
                      .filter(F.col("score") < ACCEPTED).select(F.col("doc_id").alias("__row")), "rejected")
    return rows.join(rejected, "__row", "left_anti").drop("__row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.one_of_each_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document, encoded and packed into training sequences."""
    return packing.pack_texts(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
