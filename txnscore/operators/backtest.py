"""Walk-forward evaluation: fit on all that was known, test on what came next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.scoring import decision
from txnscore.operators import models, sampling
from txnscore.operators.logistic import fit_logistic
from txnscore.schema import EVENT_TIME, LABEL
from txnscore.session import materialize

UTC = dt.timezone.utc


def walk_forward(
    rows: DataFrame, features: Sequence[str], starts: Sequence[dt.date], days: int = 7, seed: int = 42, label: str = LABEL
) -> DataFrame:
    """Refit the logistic model at every start and test it on the ``days`` after.

    ``rows`` have finite ``features``, a label and an event time.  For each
    start (00:00 UTC) a new model is fitted on all earlier rows with balanced
    classes; it predicts every row of the period, unbalanced.  All periods are
    tested in one pass.  Returns ``week_start, train_rows, test_rows,
    fraud_rows, accuracy, precision, recall``, one row per start.  A ratio
    with denominator 0 is null.  Where the earlier rows lack a class there is
    no model: ``train_rows`` is 0 and the ratios are null.
    """
    fitted, score, period = [], F.lit(None).cast("double"), F.lit(None).cast("date")
    for start in starts:
        begin = dt.datetime.combine(start, dt.time(), UTC)
        end = begin + dt.timedelta(days=days)
        earlier = rows.where(F.col(EVENT_TIME) < F.lit(begin))
        counts = sampling.count_classes(earlier, label)
        size = 2 * counts.get(1, 0) if counts.get(0, 0) else 0
        fitted.append((start, size))
        inside = (F.col(EVENT_TIME) >= F.lit(begin)) & (F.col(EVENT_TIME) < F.lit(end))
        period = F.when(inside, F.lit(start)).otherwise(period)
        if size:
            model = fit_logistic(materialize(sampling.balance_classes(earlier, seed, label)), features, label)
            score = F.when(inside, model.score()).otherwise(score)
    tested = rows.select(period.alias("week_start"), score.alias("score"), label).where(F.col("week_start").isNotNull())
    tested = tested.withColumn("prediction", F.when(F.col("score").isNotNull(), decision(F.col("score"))))
    counts = tested.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("tests"), F.count_if(F.col(label) == 1).alias("frauds"), *models.confusion_aggs("prediction", label)
    )
    weeks = rows.sparkSession.createDataFrame(fitted, "week_start date, train_rows bigint").join(counts, "week_start", "left")
    tp, fp, fn, tn = (F.coalesce(c, F.lit(0)) for c in ("tp", "fp", "fn", "tn"))
    return weeks.select(
        "week_start",
        "train_rows",
        F.coalesce("tests", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("frauds", F.lit(0)).cast("bigint").alias("fraud_rows"),
        models.ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        models.ratio(tp, tp + fp).alias("precision"),
        models.ratio(tp, tp + fn).alias("recall"),
    )
