"""Per-transaction and per-account features of the transaction history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.numeric import nan_to_null
from txnscore.schema import ACCOUNT_NUMERIC_FEATURES, ID, LABEL, STANDARD_TYPES
from txnscore.session import ensure_checkpoint_dir

ROLES = {"orig": "nameOrig", "dest": "nameDest"}

# The first hour of the history's hourly steps.
DEFAULT_ORIGIN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def balance_changes(df: DataFrame) -> DataFrame:
    """Add ``balance_change_orig`` and ``balance_change_dest``, new minus old.

    Plain double subtraction: null in gives null out; NaN and infinities follow
    IEEE rules.
    """
    return df.withColumns(
        {
            "balance_change_orig": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
            "balance_change_dest": F.col("newbalanceDest") - F.col("oldbalanceDest"),
        }
    )


def account_stats(df: DataFrame, role: str) -> DataFrame:
    """Per non-null account of a role: its row count and mean amount.

    ``role`` is ``orig`` (paying, nameOrig) or ``dest`` (receiving, nameDest);
    output columns are ``<key>, <role>_freq, mean_<role>``.  The mean skips null
    and NaN amounts and is null when none is left.  Hot accounts are handled
    by partial aggregation before the shuffle.
    """
    key = ROLES[role]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(f"{role}_freq"),
            F.avg(nan_to_null(F.col("amount").cast("double"))).alias(f"mean_{role}"),
        )
    )


def attach_account_features(df: DataFrame, orig_stats: DataFrame | None = None, dest_stats: DataFrame | None = None) -> DataFrame:
    """Add orig_freq, dest_freq, mean_orig and mean_dest to every row.

    The statistics default to those of ``df`` itself (so they include the row).
    Left joins keep the row count; a missing account or mean gives 0.  The
    statistics tables grow with the number of accounts, so no broadcast is
    forced: adaptive execution broadcasts them when their measured size is
    small and otherwise splits the partitions of hot accounts.  It can do so
    only if no aggregate stands between shuffle and join, so statistics that
    are computed here are stored first; pass stored ones otherwise.
    """
    if orig_stats is None or dest_stats is None:
        ensure_checkpoint_dir(df.sparkSession)
    orig_stats = account_stats(df, "orig").checkpoint() if orig_stats is None else orig_stats
    dest_stats = account_stats(df, "dest").checkpoint() if dest_stats is None else dest_stats
    out = df.join(orig_stats, "nameOrig", "left").join(dest_stats, "nameDest", "left")
    return out.withColumns(
        {
            "orig_freq": F.coalesce(F.col("orig_freq"), F.lit(0)).cast("bigint"),
            "dest_freq": F.coalesce(F.col("dest_freq"), F.lit(0)).cast("bigint"),
            "mean_orig": F.coalesce(F.col("mean_orig"), F.lit(0.0)),
            "mean_dest": F.coalesce(F.col("mean_dest"), F.lit(0.0)),
        }
    )


def type_vocabulary(df: DataFrame, column: str = "type") -> DataFrame:
    """Distinct non-null values with their position in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order.  The
    position is numbered over the distinct values only.
    """
    distinct = df.where(F.col(column).isNotNull()).select(F.col(column).alias("category")).distinct()
    return distinct.withColumn("position", (F.row_number().over(Window.orderBy("category")) - 1).cast("int"))


def type_indicators(categories: Sequence[str], column: str = "type") -> dict[str, Column]:
    """``type_<category>`` = 1 when the value equals the category exactly, else 0."""
    return {
        f"type_{c}": F.when(F.col(column) == F.lit(c), F.lit(1)).otherwise(F.lit(0)).cast("int") for c in categories
    }


def one_hot_long(df: DataFrame, column: str = "type") -> DataFrame:
    """One row per distinct transaction and category of ``df`` with a 0/1 indicator.

    The categories are one array, found by a scalar subquery and expanded per
    row with a generator rather than a join.
    """
    categories = df.agg(F.collect_set(column).alias("categories")).scalar()
    rows = distinct_rows(df.select(ID, column)).select(ID, F.col(column).alias("_v"), categories.alias("_all"))
    return rows.select(ID, "_v", F.explode("_all").alias("category")).select(
        ID, "category", F.when(F.col("_v") == F.col("category"), 1).otherwise(0).cast("int").alias("indicator")
    )


def time_features(df: DataFrame, origin: dt.datetime = DEFAULT_ORIGIN, step_hours: int = 1) -> DataFrame:
    """step_start = origin + (step - 1) x step length; its UTC hour and ISO weekday.

    Computed from epoch seconds, so the result does not depend on the
    session time zone.
    """
    origin_s = int(origin.timestamp())
    secs = F.lit(origin_s) + (F.col("step").cast("bigint") - 1) * F.lit(3600 * step_hours)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    return df.withColumns(
        {
            "step_start": F.timestamp_seconds(secs),
            "hour_of_day": F.pmod(secs, 86400).cast("int") / 3600,
            "day_of_week": (F.weekday(day) + 1).cast("int"),
        }
    ).withColumn("hour_of_day", F.floor("hour_of_day").cast("int"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def training_features(df: DataFrame, categories: Sequence[str] = STANDARD_TYPES) -> DataFrame:
    """The account feature set with the label, one row per input row.

    Adds account statistics (over ``df``) and type indicators; drops account
    names and the rule flag.
    """
    feats = attach_account_features(df).withColumns(type_indicators(categories))
    cols = [ID, LABEL] + ACCOUNT_NUMERIC_FEATURES + [f"type_{c}" for c in categories]
    return feats.select(*cols)


def distinct_rows(df: DataFrame, key: str = ID) -> DataFrame:
    """One row per key, where rows equal in the key are copies of each other.

    An aggregate with partial aggregation, so many copies of one key collapse
    before the shuffle.
    """
    return df.dropDuplicates([key])
