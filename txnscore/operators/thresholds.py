"""The alert threshold that serves best on labelled, unbalanced transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.operators.models import ratio
from txnscore.schema import LABEL
from txnscore.session import materialize

COUNTS = ("rows", "fraud", "test_rows", "test_fraud")


def best_thresholds(scored: DataFrame, chooses: Column, by: str = "model_name", score: str = "score", label: str = LABEL) -> DataFrame:
    """Per ``by`` value, the threshold with the highest F1, and how it does on other rows.

    A threshold flags every row whose score is at or above it.  Rows for which
    ``chooses`` is true choose among their own scores; all others test the
    choice.  Of equally good thresholds the highest is taken.  Returns ``by,
    threshold, precision, recall, test_precision, test_recall``.  A ratio with
    denominator 0 is null, and so is all the rest where no choosing row is a
    fraud.

    Rows are counted per score, dealt into ranges of scores, and summed up
    within each range on top of the totals of the ranges above it, so no task
    sees all scores of a model.
    """
    fraud, chosen = F.col(label) == 1, F.coalesce(chooses, F.lit(False))
    members = dict(zip(COUNTS, (chosen, chosen & fraud, ~chosen, ~chosen & fraud)))
    counted = scored.groupBy(by, F.col(score).alias("threshold")).agg(*[F.count_if(m).alias(c) for c, m in members.items()])
    ordered = counted.repartitionByRange(F.col(by), F.col("threshold").desc())
    ranges = materialize(ordered.withColumn("range", F.spark_partition_id()))

    above = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(by, "range").agg(*[F.sum(c).alias(c) for c in COUNTS])
    before = sums.select(by, "range", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in COUNTS])
    totals = sums.groupBy(by).agg(F.sum("fraud").alias("all_fraud"), F.sum("test_fraud").alias("all_test_fraud"))

    down_to = Window.partitionBy(by, "range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.select(by, "range", "threshold", F.col("rows").alias("own"), *[F.sum(c).over(down_to).alias(c) for c in COUNTS])
    flagged = running.join(before, [by, "range"]).join(totals, by)
    flagged = flagged.select(by, "threshold", "own", "all_fraud", "all_test_fraud", *[(F.col(c) + F.col(f"{c}_above")).alias(c) for c in COUNTS])
    f1 = 2 * F.col("fraud") / (F.col("rows") + F.col("all_fraud"))
    # Only scores of choosing rows are candidates; without any fraud there is none.
    candidate = F.when((F.col("own") > 0) & (F.col("all_fraud") > 0), F.struct(f1, "threshold"))
    best = flagged.groupBy(by).agg(F.max_by(F.struct("threshold", "all_fraud", "all_test_fraud", *COUNTS), candidate).alias("b"))
    return best.select(
        by,
        "b.threshold",
        ratio(F.col("b.fraud"), F.col("b.rows")).alias("precision"),
        ratio(F.col("b.fraud"), F.col("b.all_fraud")).alias("recall"),
        ratio(F.col("b.test_fraud"), F.col("b.test_rows")).alias("test_precision"),
        ratio(F.col("b.test_fraud"), F.col("b.all_test_fraud")).alias("test_recall"),
    )
