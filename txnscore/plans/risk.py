"""Named queries that judge fraud features and models over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import backtest, drift, recent
from txnscore.operators import features as feat
from txnscore.operators import messages as msg
from txnscore.plans.messages import decoded_messages
from txnscore.plans.training import balance_training_rows
from txnscore.schema import BALANCE_FEATURES
from txnscore.sources.tables import history

BACKTEST_STARTS = [dt.date(2026, 3, day) for day in (8, 15, 22, 29)]


def prior_day_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """What the paying and the receiving account did in the 24 hours before each transaction."""
    return recent.prior_activity(history(spark, folder))


def account_burst_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate inside and outside bursts of four payments by one account within three hours."""
    columns = ["txn_id", "event_time", "nameOrig", "isFraud"]
    return recent.burst_fraud_rate(recent.mark_bursts(history(spark, folder).select(columns)))


def backtest_weekly_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """The balance model, refitted each week on all earlier history and tested on the week after."""
    rows = feat.balance_changes(balance_training_rows(history(spark, folder)))
    return backtest.walk_forward(rows, BALANCE_FEATURES, BACKTEST_STARTS)


def live_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the model features of the live messages and those of the history."""
    accepted = msg.screen(decoded_messages(spark, folder)).where("accepted")
    live = feat.balance_changes(msg.first_delivery_rows(accepted))
    return drift.feature_drift(feat.balance_changes(feat.distinct_rows(history(spark, folder))), live, BALANCE_FEATURES)
