"""How far the distributions of a model's features have moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.numeric import is_finite
from txnscore.session import materialize

SIDES = ("history", "live")


def _values(df: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    """``feature, value`` and a count of one for the side, for every finite value."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = [F.lit(int(side == s)).cast("bigint").alias(s) for s in SIDES]
    return df.select(F.inline(entries), *counts).where(is_finite(F.col("value")))


def feature_drift(history: DataFrame, live: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: values used, means, and the largest distance of the two distribution functions.

    Returns ``feature, history_rows, live_rows, history_mean, live_mean,
    distance``, one row per feature.  Null, NaN and infinite values are left
    out.  ``distance`` is the two-sample Kolmogorov-Smirnov statistic: the
    largest difference, over all v, between the shares of values up to v.

    Values are counted, dealt into ranges, and summed up within each range on
    top of the totals of the ranges before it, so no task sees a whole feature.
    """
    pairs = _values(history, features, SIDES[0]).unionByName(_values(live, features, SIDES[1]))
    counted = pairs.groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in SIDES])
    ranges = materialize(counted.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))

    sums = ranges.groupBy("feature", "range").agg(
        *[F.sum(s).alias(f"{s}_sum") for s in SIDES], *[F.sum(F.col(s) * F.col("value")).alias(f"{s}_total") for s in SIDES]
    )
    lower = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("feature", "range", *[F.coalesce(F.sum(f"{s}_sum").over(lower), F.lit(0)).alias(f"{s}_before") for s in SIDES])
    totals = sums.groupBy("feature").agg(*[F.sum(f"{s}_sum").alias(f"{s}_rows") for s in SIDES], *[F.sum(f"{s}_total").alias(f"{s}_total") for s in SIDES])

    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.select("feature", "range", *[F.sum(s).over(up_to).alias(s) for s in SIDES])
    shares = running.join(before, ["feature", "range"]).join(totals, "feature")
    share = lambda s: (F.col(s) + F.col(f"{s}_before")) / F.when(F.col(f"{s}_rows") > 0, F.col(f"{s}_rows"))
    distances = shares.groupBy("feature").agg(F.max(F.abs(share(SIDES[0]) - share(SIDES[1]))).alias("distance"))

    named = history.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    joined = named.join(totals, "feature", "left").join(distances, "feature", "left")
    return joined.select(
        "feature",
        *[F.coalesce(f"{s}_rows", F.lit(0)).cast("bigint").alias(f"{s}_rows") for s in SIDES],
        *[F.when(F.col(f"{s}_rows") > 0, F.col(f"{s}_total") / F.col(f"{s}_rows")).alias(f"{s}_mean") for s in SIDES],
        "distance",
    )
