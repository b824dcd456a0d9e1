"""Exact and approximate quantiles per group that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not fit when one group holds a large share of
the rows.  The exact routine here is a distributed selection instead:

1. one pass counts the values of each group, infinities apart, with the
   smallest and largest finite value;
2. while the value range that holds a target rank has more than
   ``max_exact`` values, one pass histograms that range into ``buckets``
   equal-width buckets (a partial aggregate) and keeps the bucket holding
   the rank; each pass shrinks the range by about ``buckets``;
3. a last pass counts the distinct values left in each range and picks the
   ranked value with a running sum over them.

Only counts, bucket bounds and the chosen values reach the driver, bounded by
(groups x probabilities x buckets).  Quantile p is interpolated linearly at
position (count - 1) x p of the ascending values, counting from 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.numeric import nan_to_null


def _values(df: DataFrame, group: str, value: str) -> DataFrame:
    return df.select(F.col(group).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v"))


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    max_exact: int = 1_000_000,
    buckets: int = 1024,
    max_groups: int = 10_000,
) -> dict:
    """Map each non-null group value to ``{"n": count, "q": [quantile per prob]}``.

    Null and NaN values are skipped; a group without values has ``n = 0`` and
    ``None`` quantiles.  More than ``max_groups`` groups are worked on in parts.
    """
    spark = df.sparkSession
    groups = df.agg(F.approx_count_distinct(group)).first()[0]
    if groups > max_groups:
        # Groups are dealt into parts, so that what one part sends to the driver stays bounded.
        parts, found = -(-2 * groups // max_groups), {}
        for part in range(parts):
            own = df.where(F.pmod(F.hash(group), F.lit(parts)) == part)
            found |= exact_quantiles(own, group, value, probs, max_exact, buckets, max_groups * parts)
        return found
    data = _values(df, group, value).where(F.col("g").isNotNull())
    finite = F.abs("v") < float("inf")
    rows = (
        data.groupBy("g")
        .agg(
            F.count("v").alias("n"),
            F.count_if(F.col("v") == float("-inf")).alias("lowest"),
            F.count_if(F.col("v") == float("inf")).alias("highest"),
            F.min(F.when(finite, F.col("v"))).alias("lo"),
            F.max(F.when(finite, F.col("v"))).alias("hi"),
        )
        .collect()
    )
    values = data.where(finite)

    # One target per (group, 0-based rank) needed by the interpolation.
    targets: dict[tuple, dict] = {}
    plan: dict = {}
    edges: dict[tuple, float] = {}  # ranks taken by infinities
    for r in rows:
        n = r["n"]
        plan[r["g"]] = {"n": n, "pos": []}
        if n == 0:
            continue
        for p in probs:
            pos = (n - 1) * p
            k0 = math.floor(pos)
            k1 = min(k0 + 1, n - 1)
            plan[r["g"]]["pos"].append((k0, k1, pos - k0))
            for k in (k0, k1):
                if k < r["lowest"]:
                    edges[r["g"], k] = float("-inf")
                elif k >= n - r["highest"]:
                    edges[r["g"], k] = float("inf")
                else:
                    count = n - r["lowest"] - r["highest"]
                    targets.setdefault((r["g"], k), {"lo": r["lo"], "hi": r["hi"], "below": r["lowest"], "cnt": count})

    ids = {key: i for i, key in enumerate(sorted(targets, key=lambda t: (str(t[0]), t[1])))}
    gtype = df.schema[group].dataType
    tschema = T.StructType(
        [
            T.StructField("tid", T.IntegerType()),
            T.StructField("g", gtype),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("k", T.LongType()),
            T.StructField("below", T.LongType()),
        ]
    )

    def target_frame(keys):
        data_rows = [
            (ids[key], key[0], float(targets[key]["lo"]), float(targets[key]["hi"]), int(key[1]), int(targets[key]["below"]))
            for key in keys
        ]
        return F.broadcast(spark.createDataFrame(data_rows, tschema))

    in_range = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    while True:
        pending = [key for key, t in targets.items() if t["cnt"] > max_exact and t["lo"] < t["hi"]]
        if not pending:
            break
        # Divided before they are subtracted, so that no range overflows.
        width = F.col("hi") / F.lit(float(buckets)) - F.col("lo") / F.lit(float(buckets))
        bucket = F.least(F.floor(F.col("v") / width - F.col("lo") / width), F.lit(buckets - 1)).cast("int")
        hist = (
            values.join(target_frame(pending), "g")
            .where(in_range)
            .groupBy("tid", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
            .collect()
        )
        by_tid: dict[int, list] = {}
        for h in hist:
            by_tid.setdefault(h["tid"], []).append(h)
        for key in pending:
            t = targets[key]
            run = t["below"]
            for h in sorted(by_tid.get(ids[key], []), key=lambda x: x["b"]):
                if run + h["c"] > key[1]:
                    t.update(lo=h["bmin"], hi=h["bmax"], below=run, cnt=h["c"])
                    break
                run += h["c"]

    # Final pass: running counts over the distinct values left in each range.
    before = Window.partitionBy("tid").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    picked = (
        values.join(target_frame(list(targets)), "g")
        .where(in_range)
        .groupBy("tid", "v", "k", "below")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("start", F.col("below") + F.coalesce(F.sum("c").over(before), F.lit(0)))
        .where((F.col("start") <= F.col("k")) & (F.col("k") < F.col("start") + F.col("c")))
        .select("tid", "v")
        .collect()
    )
    chosen = {r["tid"]: r["v"] for r in picked}
    result = {}
    for g, info in plan.items():
        qs = []
        for k0, k1, frac in info["pos"]:
            v0, v1 = (edges[g, k] if (g, k) in edges else chosen[ids[g, k]] for k in (k0, k1))
            qs.append(v0 if frac == 0 or v0 == v1 else v0 + frac * (v1 - v0))
        result[g] = {"n": info["n"], "q": qs if info["n"] else [None] * len(probs)}
    return result


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles per group from a mergeable sketch, rank error at most n / accuracy.

    One pass with partial aggregation; memory per group is bounded by the
    accuracy, not by the group's size.
    """
    data = _values(df, group, value).where(F.col("g").isNotNull() & F.col("v").isNotNull())
    return data.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile_approx("v", list(probs), accuracy).alias("q")
    )
