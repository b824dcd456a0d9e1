"""Event-time window features per paying account over history tables.

The same grouping runs on a stream in :mod:`txnscore.streaming.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.numeric import nan_to_null
from txnscore.operators.features import utc_day


def _windowed(df: DataFrame, key: str, size: str, slide: str | None):
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return df.where(F.col(key).isNotNull() & F.col("event_time").isNotNull()).groupBy(w.alias("w"), F.col(key))


def windowed_frequency(df: DataFrame, key: str = "nameOrig", size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Rows per account and event-time window (tumbling, or sliding by ``slide``).

    Windows start on whole multiples of the slide since the epoch, so hourly
    and daily windows align with UTC hours and days.
    """
    return _windowed(df, key, size, slide).agg(F.count(F.lit(1)).alias("txn_count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "txn_count"
    )


def windowed_mean_amount(df: DataFrame, key: str = "nameOrig", size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Mean amount per account and window, skipping null and NaN amounts."""
    return _windowed(df, key, size, slide).agg(F.avg(nan_to_null(F.col("amount"))).alias("mean_amount")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "mean_amount"
    )


def daily_counts(df: DataFrame, key: str = "nameOrig") -> DataFrame:
    """Rows per account and UTC calendar day of the event time."""
    return (
        df.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
        .groupBy(key, utc_day("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def frequency_spikes(
    daily: DataFrame, key: str = "nameOrig", lookback_days: int = 7, ratio: float = 3.0, min_count: int = 3
) -> DataFrame:
    """Account-days that are busy compared with the account's previous days.

    ``daily`` has one row per account and day with ``txn_count``.
    prior_mean = (sum of the account's counts over the ``lookback_days``
    preceding days) / lookback_days, where days without rows count as 0; a
    day is flagged when its count is at least ``min_count`` and above
    ``ratio`` x prior_mean.  The window runs over one row per account-day, so
    even the busiest account contributes at most one row per day.
    """
    day_no = F.unix_date("day")
    prior = Window.partitionBy(key).orderBy(day_no).rangeBetween(-lookback_days, -1)
    with_prior = daily.withColumn(
        "prior_mean", F.coalesce(F.sum("txn_count").over(prior), F.lit(0)).cast("double") / F.lit(float(lookback_days))
    )
    return with_prior.where(
        (F.col("txn_count") >= min_count) & (F.col("txn_count") > F.lit(ratio) * F.col("prior_mean"))
    ).select(key, "day", "txn_count", "prior_mean")
