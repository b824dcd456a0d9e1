"""Profiling of labelled transaction history: shapes, classes, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.numeric import nan_to_null
from txnscore.operators.quantiles import approx_quantiles, exact_quantiles
from txnscore.schema import ID, LABEL

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, SQL type and count of present values.

    A NaN double counts as missing; empty strings and infinities are present.
    All counts come from a single aggregation pass.
    """
    counts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        counts.append(F.count(c).alias(f"c{len(counts)}"))
    one = df.agg(*counts)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().upper()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def value_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type, rows, present and distinct values, and their mean.

    Returns ``column_name, data_type, rows, non_null, distinct_values, mean``.
    Null and NaN count as missing.  The mean is null for columns that are not
    numbers or have no value.  Each value of a column is counted once before
    the columns are summed up, so a column never has to fit into one task.
    Columns go by place, so names that differ only in case stay apart.
    """
    places = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    entries, named = [], []
    for i, (f, shown) in enumerate(zip(places.schema.fields, df.columns)):
        c, number = F.col(f.name), F.lit(None).cast("double")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.cast("double")) + F.lit(0.0)  # -0.0 equals 0.0
        if isinstance(f.dataType, T.NumericType):
            number = c.cast("double")
        entries.append(F.struct(F.lit(i).alias("place"), c.cast("string").alias("value"), number.alias("number")))
        named.append((i, shown, f.dataType.simpleString().upper()))
    counted = places.select(F.inline(F.array(*entries))).groupBy("place", "value", "number").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    profile = counted.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(present).alias("non_null"),
        F.count("value").alias("distinct_values"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(present)).alias("mean"),
    )
    columns = df.sparkSession.createDataFrame(named, "place int, column_name string, data_type string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "non_null", "distinct_values")]
    return columns.join(profile, "place", "left").select("column_name", "data_type", *counts, "mean")


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per non-null label, largest class first, then label ascending."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc(label))
    )


def class_share(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and percentage of rows per non-null label.

    The percentage is taken over the aggregated rows (one per class), so the
    un-partitioned window only ever sees as many rows as there are classes.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.lit(100.0) * F.col("rows") / total).alias("share_pct"))


def amount_summary_by_class(df: DataFrame, value: str = "amount", label: str = LABEL) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of ``value`` per label.

    Null and NaN values are skipped.  Moments come from one partial-aggregated
    pass; quartiles from :func:`exact_quantiles`.
    """
    spark = df.sparkSession
    v = nan_to_null(F.col(value).cast("double"))
    moments = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        )
    )
    quartiles = exact_quantiles(df, label, value, QUARTILES)
    qschema = T.StructType(
        [T.StructField(label, df.schema[label].dataType)]
        + [T.StructField(n, T.DoubleType()) for n in ("q25", "q50", "q75")]
    )
    qdf = spark.createDataFrame([(g, *(float(x) if x is not None else None for x in r["q"])) for g, r in quartiles.items()], qschema)
    return moments.join(F.broadcast(qdf), label, "left").select(
        label, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_amount_quartiles_by_class(
    df: DataFrame, value: str = "amount", label: str = LABEL, accuracy: int = 10_000
) -> DataFrame:
    """Exact count and sketch-based quartiles (rank error at most n / accuracy)."""
    q = approx_quantiles(df, label, value, QUARTILES, accuracy)
    return q.select(
        F.col("g").alias(label),
        F.col("n"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def class_means(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Mean of each column per non-null label, skipping null and NaN values."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns])
    )


def preview(df: DataFrame, n: int = 2, order: str = ID) -> DataFrame:
    """The first ``n`` rows in load order (a top-n, not a full sort)."""
    return df.orderBy(order).limit(n)


def rank_accounts(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest paying and receiving accounts, with rank 1..k per role.

    Counts are partial aggregates; the per-role top-k runs as a window group
    limit, so each task forwards at most k rows per role.
    """
    roles = [("orig", "nameOrig"), ("dest", "nameDest")]
    counted = None
    for role, col in roles:
        part = (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("account"))
            .agg(F.count(F.lit(1)).alias("txn_count"))
            .withColumn("role", F.lit(role))
        )
        counted = part if counted is None else counted.unionByName(part)
    w = Window.partitionBy("role").orderBy(F.desc("txn_count"), F.asc("account"))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("role", F.col("rank").cast("int"), "account", "txn_count")
    )


def filter_by_label(df: DataFrame, value: int, label: str = LABEL) -> DataFrame:
    """Rows of one class; a null label belongs to neither."""
    return df.where(F.col(label) == F.lit(value))
