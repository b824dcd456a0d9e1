"""Features from what an account did shortly before or around each transaction.

An account's rows are cut into slices of event time, and a row is also sent to
the slices that need it as context.  So a window function only ever sees one
account and slice, however many rows the busiest account has.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.numeric import nan_to_null
from txnscore.operators.features import ROLES, distinct_rows
from txnscore.schema import EVENT_TIME, ID
from txnscore.session import materialize

HOUR_US = 3_600_000_000
FIGURES = {"rows": "bigint", "priced": "bigint", "total": "double"}


def _slice(time: Column, width: int) -> Column:
    return F.floor(time / F.lit(width)).cast("bigint")


def _accounts(df: DataFrame) -> DataFrame:
    """Two rows per transaction, one for each role: what :func:`prior_activity` counts."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(key).alias("account")) for role, key in ROLES.items()])
    amount = nan_to_null(F.col("amount").cast("double"))
    return df.select(
        ID,
        F.unix_micros(EVENT_TIME).alias("time"),
        F.lit(1).cast("bigint").alias("rows"),
        amount.isNotNull().cast("bigint").alias("priced"),
        F.coalesce(amount, F.lit(0.0)).alias("total"),
        F.inline(roles),
    )


def prior_activity(df: DataFrame, hours: int = 24, slices: int = 24) -> DataFrame:
    """Per distinct transaction: frequency and mean amount of its accounts in the preceding ``hours``.

    Returns ``txn_id, prior_orig_freq, prior_orig_mean, prior_dest_freq,
    prior_dest_mean``.  For a transaction at t these cover its account's
    transactions from t - ``hours`` (included) to t (excluded), so neither the
    transaction itself nor a later one has a part in them.  Accounts are
    separate by role.  Means skip null and NaN amounts; a null account, and a
    mean without any amount, give 0.

    The range is cut into ``slices``.  Whole slices between its two ends are
    added from one total per account and slice; only the slices at the ends are
    looked at row by row.
    """
    span = hours * HOUR_US
    width = span // slices
    if width * slices != span:
        raise ValueError("the range must be a whole number of microseconds per slice")
    rows = materialize(_accounts(distinct_rows(df.select(ID, EVENT_TIME, "amount", *ROLES.values()))))
    known = rows.where(F.col("account").isNotNull()).withColumn("slice", _slice(F.col("time"), width))
    key = ["role", "account"]

    # Rows of the day before that a slice may still reach, moved on to its time.
    earlier = known.withColumns({"slice": F.col("slice") + slices, "time": F.col("time") + span, ID: F.lit(None).cast("bigint")})
    # The slices in between, as one row that lies before all others of the slice.
    between = Window.partitionBy(*key).orderBy("slice").rangeBetween(1 - slices, -1)
    totals = known.groupBy(*key, "slice").agg(*[F.sum(c).alias(c) for c in FIGURES])
    carried = totals.select(*key, "slice", *[F.coalesce(F.sum(c).over(between), F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()])
    carried = carried.withColumns({"time": F.col("slice") * width - 1, ID: F.lit(None).cast("bigint")})
    ahead = F.lit(False).alias("ahead")
    both = known.select("*", ahead).unionByName(carried.select("*", ahead)).unionByName(earlier.select("*", F.lit(True).alias("ahead")))

    # Both frames start at one end of the slice and only grow, so each row is added once.
    group = Window.partitionBy(*key, "slice")
    before = group.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    in_reach = group.orderBy(-F.col("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def figure(c: str) -> Column:
        now = F.sum(F.when(~F.col("ahead"), F.col(c))).over(before)
        day_before = F.sum(F.when(F.col("ahead"), F.col(c))).over(in_reach)
        return (F.coalesce(now, F.lit(0)) + F.coalesce(day_before, F.lit(0))).cast(FIGURES[c]).alias(c)

    found = both.select(ID, "role", *[figure(c) for c in FIGURES]).where(F.col(ID).isNotNull())
    unknown = rows.where(F.col("account").isNull()).select(ID, "role", *[F.lit(0).cast(t).alias(c) for c, t in FIGURES.items()])
    mean = F.when(F.col("priced") > 0, F.col("total") / F.col("priced")).otherwise(F.lit(0.0))
    per_role = found.unionByName(unknown).select(ID, "role", F.col("rows").alias("freq"), mean.alias("mean"))
    features = [F.max(F.when(F.col("role") == role, F.col(c))).alias(f"prior_{role}_{c}") for role in ROLES for c in ("freq", "mean")]
    return per_role.groupBy(ID).agg(*features)


def mark_bursts(df: DataFrame, key: str = "nameOrig", size: int = 4, hours: float = 3, slice_hours: float = 12) -> DataFrame:
    """The distinct transactions of ``df`` with boolean ``in_burst``.

    A transaction is in a burst if it belongs to some set of at least ``size``
    transactions with the same ``key`` whose event times lie within ``hours``.
    In order of time such a set can be taken as neighbours, so looking at the
    ``size`` - 1 rows on either side is enough.  A null key is in no burst.
    """
    within, width = int(hours * HOUR_US), int(slice_hours * HOUR_US)
    rows = materialize(distinct_rows(df))
    time = F.unix_micros(EVENT_TIME)
    reached = F.sequence(_slice(time - within, width), _slice(time + within, width))
    placed = rows.where(F.col(key).isNotNull()).select(
        ID, F.col(key).alias("account"), time.alias("time"), _slice(time, width).alias("own"), F.explode(reached).alias("slice")
    )
    order = Window.partitionBy("account", "slice").orderBy("time", ID)
    spans = [F.lead("time", size - 1 - k).over(order) - F.lag("time", k).over(order) for k in range(size)]
    close = reduce(or_, [F.coalesce(span <= within, F.lit(False)) for span in spans])
    members = placed.select(ID, "own", "slice", close.alias("close")).where((F.col("own") == F.col("slice")) & F.col("close"))
    return rows.join(members.select(ID, F.lit(True).alias("in_burst")), ID, "left").withColumn(
        "in_burst", F.coalesce("in_burst", F.lit(False))
    )


def burst_fraud_rate(marked: DataFrame, label: str = "isFraud") -> DataFrame:
    """Transactions, labelled and fraudulent ones and the fraud rate, inside and outside bursts (always two rows)."""
    spark = marked.sparkSession
    counts = marked.groupBy("in_burst").agg(
        F.count(F.lit(1)).alias("transactions"), F.count(label).alias("labelled"), F.count_if(F.col(label) == 1).alias("fraud")
    )
    both = spark.createDataFrame([(True,), (False,)], "in_burst boolean").join(counts, "in_burst", "left")
    filled = both.select("in_burst", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transactions", "labelled", "fraud")])
    return filled.withColumn("fraud_rate", F.when(F.col("labelled") > 0, F.col("fraud") / F.col("labelled")))
