"""Screening of decoded transaction messages: quarantine, dedupe, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.numeric import is_finite
from txnscore.operators.features import DEFAULT_ORIGIN, utc_day
from txnscore.schema import EVENT_TIME, HISTORY_COLUMNS

SCORED_NUMBERS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def reject_reason() -> Column:
    """First reason that applies, or null when the message is usable for scoring."""
    any_null = F.lit(False)
    any_bad = F.lit(False)
    for c in SCORED_NUMBERS:
        any_null = any_null | F.col(c).isNull()
        any_bad = any_bad | ~is_finite(F.col(c))
    return (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("txn_id").isNull(), F.lit("missing_id"))
        .when(any_null, F.lit("null_feature"))
        .when(any_bad, F.lit("non_finite"))
    )


def screen(decoded: DataFrame) -> DataFrame:
    """Add ``reason`` and ``accepted`` (reason is null) to decoded messages."""
    return decoded.withColumn("reason", reject_reason()).withColumn("accepted", F.col("reason").isNull())


def first_delivery(accepted: DataFrame) -> DataFrame:
    """One row per txn_id: the earliest-published message (ties: lower msg_id)
    and the number of accepted copies.  A partial aggregate, so a transaction
    delivered many times collapses before the shuffle."""
    first = F.min(F.struct("publish_time", "msg_id"))
    return accepted.groupBy("txn_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "txn_id", F.col("f.msg_id").alias("msg_id"), F.col("f.publish_time").alias("publish_time"), "copies"
    )


def first_delivery_rows(accepted: DataFrame) -> DataFrame:
    """The full decoded row of each transaction's first delivery."""
    cols = [c for c in accepted.columns if c != "txn_id"]
    first = F.min(F.struct("publish_time", "msg_id", *[c for c in cols if c not in ("publish_time", "msg_id")]))
    return accepted.groupBy("txn_id").agg(first.alias("f")).select("txn_id", "f.*")


def history_rows(transactions: DataFrame, origin: dt.datetime = DEFAULT_ORIGIN) -> DataFrame:
    """Decoded transactions as history rows.

    A missing step follows from the event time, counted in hours from
    ``origin``, and a missing event time is the start of the step's hour.  Rows
    that lack both are left out.
    """
    start = int(origin.timestamp())
    hour = F.floor((F.unix_seconds(EVENT_TIME) - start) / 3600) + 1
    time = F.timestamp_seconds(F.lit(start) + (F.col("step").cast("bigint") - 1) * 3600)
    filled = {"step": F.coalesce("step", hour.try_cast("int")), EVENT_TIME: F.coalesce(EVENT_TIME, time)}
    return transactions.withColumns(filled).where(F.col("step").isNotNull() & F.col(EVENT_TIME).isNotNull()).select(HISTORY_COLUMNS)


def lateness_profile(decoded: DataFrame) -> DataFrame:
    """Per UTC publish date: messages, timed ones, late by > 1 hour / > 1 day, max delay."""
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_time")).cast("double") / 1e6
    return decoded.groupBy(utc_day("publish_time").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("timed"),
        F.count(F.when(delay > 3600, F.lit(1))).alias("late_1h"),
        F.count(F.when(delay > 86400, F.lit(1))).alias("late_1d"),
        F.max(delay).alias("max_delay_seconds"),
    )
