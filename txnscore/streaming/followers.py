"""Money on the move: what an account pays soon after it received money under an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def following_payments(alerts: DataFrame, payments: DataFrame, hours: int = 24, delay: str = "4 days") -> DataFrame:
    """Pairs of an alert and a later payment by the account that received its money.

    The payment's event time is after that of the alert, by at most ``hours``.
    Null accounts and event times match nothing.  Both inputs may be streams;
    messages up to ``delay`` late still count.  Rows meet by account and span
    of ``hours``, so that the payments of a busy account are spread over tasks:
    an alert goes to its own span and the next, a payment to its own.
    """
    span = F.floor(F.unix_seconds("event_time") / (3600 * hours))
    received = alerts.where(F.col("event_time").isNotNull() & F.col("nameDest").isNotNull()).select(
        F.col("txn_id").alias("alert_txn_id"),
        F.col("nameDest").alias("account"),
        F.col("event_time").alias("alert_time"),
        F.explode(F.array(span, span + 1)).alias("span"),
    )
    paid = payments.where(F.col("event_time").isNotNull() & F.col("nameOrig").isNotNull()).select(
        F.col("txn_id").alias("next_txn_id"),
        F.col("nameOrig").alias("payer"),
        F.col("event_time").alias("next_time"),
        span.alias("next_span"),
        F.col("type").alias("next_type"),
        F.col("amount").alias("next_amount"),
    )
    follows = (
        (F.col("account") == F.col("payer"))
        & (F.col("span") == F.col("next_span"))
        & (F.col("next_time") > F.col("alert_time"))
        & (F.col("next_time") <= F.col("alert_time") + F.expr(f"interval {int(hours)} hours"))
    )
    pairs = received.withWatermark("alert_time", delay).join(paid.withWatermark("next_time", delay), follows)
    seconds = (F.unix_micros("next_time") - F.unix_micros("alert_time")) / 1e6
    return pairs.select("alert_txn_id", "next_txn_id", "account", "next_type", "next_amount", seconds.alias("seconds_after"))
