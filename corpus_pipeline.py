"""A training corpus from raw documents: good texts, without boilerplate and near-duplicates, mixed and encoded.

Every stage takes the documents that the one before it left and returns documents again; the last returns
their token digests.  ``run`` writes each stage's result to the shared scratch folder before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm import bpe, mixture, near_duplicates, quality, site_lines
from partflow.llm.storage import saved
from partflow.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labelled ones."""
    scored = quality.with_quality(docs, quality.trained_on_labels(spark, tables_dir), "quality score")
    return scored.where(F.col("quality score") >= quality.GOOD).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many documents of their source carry."""
    return site_lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near-duplicates."""
    found = near_duplicates.near_duplicate_classes(docs)
    return docs.join(found.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the order of the mix's schedule, as often as it takes them: each time that it takes at least half of
    their words.

    Only the last document of a source is ever taken in part.  A document stands where its first words do."""
    sizes = saved(docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size")), "word-counts")
    taken = (mixture.mixture(sizes).groupBy("doc_id", "place", "repeat", "size").agg(F.sum("n_words").alias("n"), F.min("slot").alias("slot"))
             .where("n > 0 AND 2 * n >= size").groupBy(F.col("doc_id").alias("taken id"), "repeat").agg(F.min("slot").alias("mix slot")))
    return (docs.join(saved(taken, "taken"), F.col("doc_id") == F.col("taken id"))
            .repartitionByRange("mix slot", "doc_id").sortWithinPartitions("mix slot", "doc_id").select(docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return bpe.token_digests(docs, bpe.default_rank_file())


STAGES = [
    ("quality", good_texts),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", one_of_each_class),
    ("mixture", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
