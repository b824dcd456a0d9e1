"""Corpus pipeline: from raw documents to packed training sequences.

Every stage takes the documents that its predecessor kept, written as Parquet
and read again, and all but the last return them with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import decontamination, ngram_join, packing, quality_classifier, quality_rules
from txnscore.llm.queries import pack_documents
from txnscore.llm.storage import saved
from txnscore.sources.tables import read_table

MIN_SCORE = 0.3


def _labelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the learners are fitted on: all documents, also those that a stage before has dropped."""
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def _kept(docs: DataFrame, judged: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that a judge of texts keeps, with all their columns, which it sees under no name of its own."""
    row = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return judged(row).select("document.*")


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, scores below 0.3."""
    model = quality_classifier.fit(*_labelled(spark, folder))
    return _kept(docs, lambda texts: quality_classifier.with_score(texts, model).where(F.col("score") >= MIN_SCORE))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a learned quality rule."""
    rules = quality_rules.fit(*_labelled(spark, folder))
    return _kept(docs, lambda texts: quality_rules.judge(texts, rules).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares 80 percent of its five-word shingles."""
    return ngram_join.one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the documents; drop those that mostly consist of them."""
    clean = decontamination.clean(docs, read_table(spark, folder, "benchmark"))
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", size).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and join it into training sequences of at most 4096 token ids."""
    return packing.sequences(pack_documents(docs))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
