"""Fraud alerts grouped into cases: networks of accounts that alerts link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.schema import EVENT_TIME, ID, LABEL
from txnscore.session import materialize

PAYER, PAYEE = "nameOrig", "nameDest"


def account_groups(links: DataFrame) -> DataFrame:
    """``account, head`` for every account of the links ``high, low``; ``head`` is the least account of its group.

    Each step lets accounts point at the least account that they know of.  An
    account first passes its own least one to those above it, then to those
    below, until no pointer changes.  Chains shrink by a constant factor per
    step, so their length hardly matters, and the table never grows.  What an
    account knows is stored before it is joined back, so that the links of a
    very busy account can be split over tasks.
    """
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()
    accounts = materialize(links.select(F.explode(F.array("high", "low")).alias("account")).distinct())
    links = materialize(links.where(F.col("high") != F.col("low")))
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.union(links.select("low", "high")).toDF("account", "other")
        least = materialize(both.groupBy("account").agg(F.min("other").alias("least")))
        above = both.join(least, "account").where(F.col("other") > F.col("account"))
        raised = materialize(above.select(F.col("other").alias("high"), F.least("account", "least").alias("low")).distinct())
        least = materialize(raised.groupBy("high").agg(F.min("low").alias("least")))
        below = raised.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialize(below.union(least).distinct())
    heads = links.select(F.col("high").alias("account"), F.col("low").alias("head"))
    return accounts.join(heads, "account", "left").select("account", F.coalesce("head", "account").alias("head"))


def link_cases(alerts: DataFrame) -> DataFrame:
    """The alerts with ``case_id``, the lowest ``txn_id`` of all alerts in their case.

    Alerts belong together if they share an account, whichever of them pays or
    receives, directly or through a chain of other alerts.  A null account
    links nothing; an alert without accounts is a case of its own.  ``alerts``
    has one row per ``txn_id``.
    """
    alerts = materialize(alerts.withColumn("account", F.coalesce(PAYER, PAYEE)))
    linked = alerts.where(F.col("account").isNotNull())
    groups = account_groups(linked.select(F.col("account").alias("high"), F.coalesce(PAYEE, "account").alias("low")))
    placed = materialize(linked.select(ID, "account").join(groups, "account").select(ID, "head"))
    first = materialize(placed.groupBy("head").agg(F.min(ID).alias("case_id")))
    cases = placed.join(first, "head").select(ID, "case_id")
    return alerts.drop("account").join(cases, ID, "left").withColumn("case_id", F.coalesce("case_id", ID))


def case_report(linked: DataFrame) -> DataFrame:
    """Per case: alerts, different accounts, amount, first and last event time, and alerts that were fraud."""
    members = linked.select("case_id", F.explode(F.array(PAYER, PAYEE)).alias("account")).where(F.col("account").isNotNull())
    accounts = members.distinct().groupBy("case_id").agg(F.count(F.lit(1)).alias("accounts"))
    cases = linked.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("amount").alias("amount"),
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
        F.count_if(F.col(LABEL) == 1).alias("fraud"),
    )
    return cases.join(accounts, "case_id", "left").select(
        "case_id", "alerts", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"), "amount", "first_time", "last_time", "fraud"
    )
