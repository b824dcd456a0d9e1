"""Repeatable sampling, class balancing and stratified splitting.

Draws depend only on a seed and the transaction id (see
:mod:`txnscore.functions.hashing`), never on partitioning or row order.
Exact draws ("the first n rows in digest order") avoid a global sort: a
histogram over the digest's leading hex digits finds the bucket where the
quota runs out, all rows of earlier buckets are taken, and only the one
boundary bucket per group is ranked.  Rows with equal ids are copies; the
boundary bucket is collapsed to one row per id with a copy count and
expanded again, so a heavily repeated id never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.hashing import seeded_digest, unit_draw_below
from txnscore.schema import ID, LABEL

PREFIX_DIGITS = 4  # 65,536 digest buckets


def sample_fraction(df: DataFrame, fraction: float, seed: int, id_col: str = ID) -> DataFrame:
    """Bernoulli sample by seeded hash of the id; copies are all in or all out."""
    return df.where(unit_draw_below(id_col, seed, fraction))


def mark_first_by_digest(
    df: DataFrame,
    quotas: Mapping,
    seed: int,
    group: str = LABEL,
    id_col: str = ID,
    flag: str = "_first",
) -> DataFrame:
    """All rows of ``df`` with boolean ``flag``: among the first ``quotas[g]``
    rows of group g in (digest, id) order.

    Rows of groups without a quota are marked false.  Raises when a group has
    fewer rows than its quota.
    """
    digest = seeded_digest(id_col, seed)
    keyed = df.withColumn("_h", digest).withColumn("_b", F.substring("_h", 1, PREFIX_DIGITS))
    wanted = {g: int(k) for g, k in quotas.items() if int(k) > 0}
    cols = df.columns
    if not wanted:
        return df.withColumn(flag, F.lit(False))
    hist = (
        keyed.where(F.col(group).isin(list(wanted)))
        .groupBy(group, "_b")
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    by_group: dict = {}
    for r in hist:
        by_group.setdefault(r[group], []).append((r["_b"], r["c"]))
    cut: dict = {}  # group -> (boundary bucket, rows still needed from it)
    for g, k in wanted.items():
        run = 0
        for b, c in sorted(by_group.get(g, [])):
            if run + c >= k:
                cut[g] = (b, k - run)
                break
            run += c
        else:
            raise ValueError(f"group {g!r} has {run} rows, fewer than the {k} requested")

    before_cut = F.lit(False)
    at_cut = F.lit(False)
    need = F.lit(None).cast("long")
    for g, (b, n) in cut.items():
        is_g = F.col(group) == F.lit(g)
        before_cut = before_cut | (is_g & (F.col("_b") < F.lit(b)))
        at_cut = at_cut | (is_g & (F.col("_b") == F.lit(b)))
        need = F.when(is_g, F.lit(n)).otherwise(need)

    plain = keyed.where(~at_cut).withColumn(flag, before_cut).select(*cols, flag)
    edge = keyed.where(at_cut)
    # Boundary buckets: one row per id with its copy count, a running count
    # in (digest, id) order, then each id re-expanded into its copies.
    ids = edge.groupBy(group, "_h", id_col).agg(F.count(F.lit(1)).alias("_copies"))
    run = Window.partitionBy(group).orderBy("_h", id_col).rowsBetween(Window.unboundedPreceding, -1)
    takes = (
        ids.withColumn("_before", F.coalesce(F.sum("_copies").over(run), F.lit(0)))
        .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_copies"), need - F.col("_before"))))
        .select(group, id_col, "_take", "_copies")
    )
    reps = edge.dropDuplicates([group, id_col]).select(*cols)
    marks = F.concat(
        F.array_repeat(F.lit(True), F.col("_take").cast("int")),
        F.array_repeat(F.lit(False), (F.col("_copies") - F.col("_take")).cast("int")),
    )
    expanded = reps.join(takes, [group, id_col]).select(*cols, F.explode(marks).alias(flag))
    return plain.unionByName(expanded)


def first_by_digest(df: DataFrame, quotas: Mapping, seed: int, group: str = LABEL, id_col: str = ID) -> DataFrame:
    """For each group value g, the first ``quotas[g]`` rows in (digest, id) order."""
    marked = mark_first_by_digest(df.where(F.col(group).isin(list(quotas))), quotas, seed, group, id_col)
    return marked.where(F.col("_first")).drop("_first")


def count_classes(df: DataFrame, label: str = LABEL) -> dict:
    """Rows per non-null label as a small driver-side dict."""
    return {r[label]: r["n"] for r in df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def sample_exact(df: DataFrame, n: int, seed: int, value: int = 0, label: str = LABEL) -> DataFrame:
    """Exactly ``n`` rows with ``label == value``, first in digest order."""
    return first_by_digest(df.where(F.col(label) == F.lit(value)), {value: n}, seed, label)


def balance_classes(df: DataFrame, seed: int, label: str = LABEL, minority: int = 1, majority: int = 0) -> DataFrame:
    """Every minority row plus as many majority rows, drawn exactly by digest."""
    counts = count_classes(df, label)
    n = counts.get(minority, 0)
    fraud = df.where(F.col(label) == F.lit(minority))
    if n == 0:
        return fraud
    return fraud.unionByName(sample_exact(df, n, seed, majority, label))


def approx_balance_classes(df: DataFrame, seed: int, label: str = LABEL, minority: int = 1, majority: int = 0) -> DataFrame:
    """Every minority row plus a Bernoulli sample of the majority of expected equal size.

    Each majority row is kept independently with probability F / L; one
    pass, no ranking, for inputs too large for an exact draw.
    """
    counts = count_classes(df, label)
    f, l_ = counts.get(minority, 0), counts.get(majority, 0)
    p = min(1.0, f / l_) if l_ else 0.0
    legit = df.where(F.col(label) == F.lit(majority)).sample(withReplacement=False, fraction=p, seed=seed)
    return df.where(F.col(label) == F.lit(minority)).unionByName(legit)


def split_quotas(counts: Mapping, test_share: float) -> dict:
    """Test rows per class: ceil(share x n) shared by largest remainder, ties to the lower label."""
    from fractions import Fraction
    from math import ceil, floor

    n = sum(counts.values())
    total = ceil(Fraction(repr(test_share)) * n) if n else 0
    exact = {c: Fraction(total * k, n) for c, k in counts.items()} if n else {}
    quota = {c: floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, test_share: float, seed: int, label: str = LABEL, id_col: str = ID) -> DataFrame:
    """All rows of ``df`` with ``split`` = 'test' or 'train'.

    Per class, the first quota rows in (digest, id) order are the test rows.
    The input should be materialised (for example checkpointed): it is
    scanned for counts, the histogram and the final assignment.
    """
    quotas = split_quotas(count_classes(df, label), test_share)
    marked = mark_first_by_digest(df, quotas, seed, label, id_col, "_test")
    return marked.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")
