"""Named queries that draw the training sets: sample, balance and split.

The balanced set is checkpointed (written below ``spark.checkpoint.dir``)
before it is split, because the split scans it several times and its rows
must not be drawn again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import features as feat
from txnscore.operators import sampling
from txnscore.operators.profile import class_means
from txnscore.operators.training import load_stats, save_stats
from txnscore.schema import ID, LABEL
from txnscore.session import materialize, run_folder
from txnscore.sources.tables import history

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
BALANCE_SEED = 42
SPLIT_SEED = 2
TEST_SHARE = 0.2

MEAN_FEATURES = [
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "orig_freq",
    "dest_freq",
    "mean_orig",
    "mean_dest",
]


def balanced_history(spark: SparkSession, folder: str, seed: int = BALANCE_SEED) -> DataFrame:
    return materialize(sampling.balance_classes(history(spark, folder), seed))


def split_balanced(balanced: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return sampling.stratified_split(balanced, test_share, seed)


def sample_history_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 10% sample of history by seeded hash of the id."""
    return sampling.sample_fraction(history(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED)


def sample_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """As many legitimate rows as there are fraud rows, by digest order."""
    df = history(spark, folder)
    n = sampling.count_classes(df).get(1, 0)
    return sampling.sample_exact(df, n, BALANCE_SEED, 0)


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every fraud row plus an equal number of legitimate rows."""
    return sampling.balance_classes(history(spark, folder), BALANCE_SEED)


def approx_balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every fraud row plus a Bernoulli sample of legitimate rows."""
    return sampling.approx_balance_classes(history(spark, folder), BALANCE_SEED).select(ID, LABEL)


def stratified_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split of the balanced set preserving the class ratio."""
    return split_balanced(balanced_history(spark, folder)).select(ID, LABEL, "split")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class in the balanced set and in each split."""
    split = split_balanced(balanced_history(spark, folder))
    per_split = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    whole = split.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows")).withColumn("split", F.lit("all"))
    return per_split.unionByName(whole).select("split", LABEL, "rows")


def balanced_vs_parent_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and feature: mean over the balanced rows and over all history."""
    df = history(spark, folder)
    orig, dest = (materialize(feat.account_stats(df, role)) for role in feat.ROLES)
    parent = feat.attach_account_features(df, orig, dest)
    balanced = feat.attach_account_features(sampling.balance_classes(df, BALANCE_SEED), orig, dest)

    def long(means: DataFrame, name: str) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias(name)) for c in MEAN_FEATURES]
        return means.select(LABEL, F.explode(F.array(*entries)).alias("e")).select(LABEL, "e.*")

    bal = long(class_means(balanced, MEAN_FEATURES), "balanced_mean")
    par = long(class_means(parent, MEAN_FEATURES), "parent_mean")
    return bal.join(par, [LABEL, "feature"], "full").select(LABEL, "feature", "balanced_mean", "parent_mean")


def sampled_account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination statistics of the 10% training sample, written where the account model keeps them."""
    sample = sampling.sample_fraction(history(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED)
    path = run_folder(spark, "train_account_model")
    save_stats(path, {role: feat.account_stats(sample, role) for role in feat.ROLES})
    return account_stats_long(*[load_stats(spark, path, role) for role in feat.ROLES])


def account_stats_long(orig: DataFrame, dest: DataFrame) -> DataFrame:
    """Both roles' statistics in one table: role, account, freq, mean_amount."""
    orig = orig.select(
        F.lit("orig").alias("role"), F.col("nameOrig").alias("account"), F.col("orig_freq").alias("freq"), F.col("mean_orig").alias("mean_amount")
    )
    dest = dest.select(
        F.lit("dest").alias("role"), F.col("nameDest").alias("account"), F.col("dest_freq").alias("freq"), F.col("mean_dest").alias("mean_amount")
    )
    return orig.unionByName(dest)


# Reference SQL (DuckDB dialect) for the queries above, over views named
# after the tables.  Draws use md5 of '<seed>:' || txn_id, as in Spark.

SAMPLE_HISTORY_FRACTION_SQL = """
SELECT * FROM txn_history
WHERE substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 16) < '1999999999999a00'
"""

_BALANCED = """
legit AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(txn_id AS VARCHAR)), txn_id) AS rn
  FROM txn_history WHERE isFraud = 0
),
picked AS (
  SELECT * EXCLUDE (rn) FROM legit WHERE rn <= (SELECT count(*) FROM txn_history WHERE isFraud = 1)
),
balanced AS (SELECT * FROM txn_history WHERE isFraud = 1 UNION ALL SELECT * FROM picked)
"""

SAMPLE_EXACT_ROWS_SQL = "WITH " + _BALANCED + "SELECT * FROM picked"

BALANCE_CLASSES_SQL = "WITH " + _BALANCED + "SELECT * FROM balanced"

_SPLIT = (
    _BALANCED
    + """,
sizes AS (SELECT isFraud, count(*) AS n_c FROM balanced GROUP BY isFraud),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM sizes),
share AS (
  SELECT isFraud, n_c, t * n_c // n AS q0, (t * n_c) % n AS rem,
         t - sum(t * n_c // n) OVER () AS left_over FROM sizes, tot
),
quota AS (
  SELECT isFraud, q0 + CASE WHEN row_number() OVER (ORDER BY rem DESC, isFraud) <= left_over THEN 1 ELSE 0 END AS q
  FROM share
),
ranked AS (
  SELECT b.*, row_number() OVER (PARTITION BY b.isFraud ORDER BY md5('2:' || CAST(b.txn_id AS VARCHAR)), b.txn_id) AS rk
  FROM balanced b
),
split AS (
  SELECT r.* EXCLUDE (rk), CASE WHEN rk <= q THEN 'test' ELSE 'train' END AS split
  FROM ranked r JOIN quota USING (isFraud)
)
"""
)

STRATIFIED_TRAIN_TEST_SPLIT_SQL = "WITH " + _SPLIT + "SELECT txn_id, isFraud, split FROM split"

SPLIT_CLASS_COUNTS_SQL = (
    "WITH "
    + _SPLIT
    + """
SELECT split, isFraud, count(*) AS rows FROM split GROUP BY split, isFraud
UNION ALL
SELECT 'all', isFraud, count(*) FROM balanced GROUP BY isFraud
"""
)

SAMPLED_ACCOUNT_STATS_SQL = """
WITH s AS (
  SELECT * FROM txn_history
  WHERE substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 16) < '1999999999999a00'
)
SELECT 'orig' AS role, nameOrig AS account, count(*) AS freq,
       avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_amount
FROM s WHERE nameOrig IS NOT NULL GROUP BY nameOrig
UNION ALL
SELECT 'dest', nameDest, count(*), avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END)
FROM s WHERE nameDest IS NOT NULL GROUP BY nameDest
"""

BALANCED_VS_PARENT_MEANS_SQL = (
    "WITH "
    + _BALANCED
    + """,
o AS (SELECT nameOrig, count(*) AS orig_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_orig
      FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
d AS (SELECT nameDest, count(*) AS dest_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_dest
      FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest),
feats AS (
  SELECT 'parent' AS src, h.* FROM txn_history h UNION ALL SELECT 'balanced', b.* FROM balanced b
),
f AS (
  SELECT src, isFraud, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         coalesce(o.orig_freq, 0) AS orig_freq, coalesce(d.dest_freq, 0) AS dest_freq,
         coalesce(o.mean_orig, 0) AS mean_orig, coalesce(d.mean_dest, 0) AS mean_dest
  FROM feats x LEFT JOIN o ON x.nameOrig = o.nameOrig LEFT JOIN d ON x.nameDest = d.nameDest
  WHERE isFraud IS NOT NULL
),
l AS (
  UNPIVOT (SELECT src, isFraud, CAST(step AS DOUBLE) AS step, amount, oldbalanceOrg, newbalanceOrig,
                  oldbalanceDest, newbalanceDest, CAST(orig_freq AS DOUBLE) AS orig_freq,
                  CAST(dest_freq AS DOUBLE) AS dest_freq, mean_orig, mean_dest FROM f)
  ON step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, orig_freq, dest_freq,
     mean_orig, mean_dest
  INTO NAME feature VALUE v
)
SELECT isFraud, feature,
       avg(CASE WHEN isnan(v) THEN NULL ELSE v END) FILTER (WHERE src = 'balanced') AS balanced_mean,
       avg(CASE WHEN isnan(v) THEN NULL ELSE v END) FILTER (WHERE src = 'parent') AS parent_mean
FROM l GROUP BY isFraud, feature
"""
)
