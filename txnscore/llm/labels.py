"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, where: Column | None = None
) -> DataFrame:
    """At most ``max_rows`` labelled texts as ``doc_id, text, label`` (0 or 1).

    The sample is the first ``max_rows`` labelled ids in hash order: the same
    for any partitioning, and all of them where there are no more.  Labels
    other than 0 and 1, null ids and ids with contradicting labels are left
    out.  Only ids and labels are ranked, and the bounded result may be sent
    to every executor, so texts are neither sorted nor shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    if where is not None:
        known = known.where(where)
    agreed = known.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
    chosen = (
        agreed.where(F.col("label") == F.col("_other"))
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
