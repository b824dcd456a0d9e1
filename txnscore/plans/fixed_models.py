"""Named queries that score history with known model coefficients."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import features as feat
from txnscore.operators import models
from txnscore.plans.training_sets import balanced_history, split_balanced
from txnscore.schema import ID, LABEL
from txnscore.sources.tables import MODEL_TERMS, history, read_table

BALANCE_MODEL = "balance_v1"
ACCOUNT_MODEL = "account_v1"
THRESHOLD = 0.5


def linear_model(spark: SparkSession, folder: str, name: str) -> models.LinearModel:
    return models.load_linear_model(read_table(spark, folder, MODEL_TERMS), name)


def scored_history(spark: SparkSession, folder: str, model: models.LinearModel) -> DataFrame:
    """Every scorable history row (copies each time) under a balance-feature model."""
    return models.score_rows(feat.balance_changes(history(spark, folder)), model)


def account_feature_rows(spark: SparkSession, folder: str, model: models.LinearModel) -> DataFrame:
    """History rows with the account feature set the model names, copies each time."""
    categories = [f[len("type_"):] for f in model.features if f.startswith("type_")]
    return feat.attach_account_features(history(spark, folder)).withColumns(feat.type_indicators(categories))


def predict_history_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction of balance_v1 per distinct scorable transaction."""
    model = linear_model(spark, folder, BALANCE_MODEL)
    scored = scored_history(spark, folder, model)
    return feat.distinct_rows(scored).select(
        ID, "step", "amount", F.col(LABEL).alias("is_fraud"), "score", "prediction"
    )


def flag_history_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose balance_v1 fraud probability exceeds the threshold."""
    model = linear_model(spark, folder, BALANCE_MODEL)
    scored = scored_history(spark, folder, model).where(F.col("probability") > THRESHOLD)
    return feat.distinct_rows(scored).select(ID, "type", "amount", "nameOrig", "nameDest", "probability")


def accuracy_per_split(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of balance_v1 on the train and test rows of the balanced set."""
    model = linear_model(spark, folder, BALANCE_MODEL)
    split = split_balanced(balanced_history(spark, folder))
    scored = models.score_rows(feat.balance_changes(split), model)
    return models.accuracy_by(scored, ["split"])


def accuracy_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Train minus test accuracy of balance_v1."""
    return models.accuracy_gap(accuracy_per_split(spark, folder))


def confusion_counts_unbalanced(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall on all history."""
    model = linear_model(spark, folder, BALANCE_MODEL)
    return models.confusion_summary(scored_history(spark, folder, model))


def prediction_report_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction type: rows, flagged rows and amount, confusion counts."""
    model = linear_model(spark, folder, BALANCE_MODEL)
    return models.prediction_report(scored_history(spark, folder, model), ["type"])


def score_history_account_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction of account_v1 per distinct scorable transaction."""
    model = linear_model(spark, folder, ACCOUNT_MODEL)
    scored = models.score_rows(account_feature_rows(spark, folder, model), model)
    return feat.distinct_rows(scored).select(ID, F.col(LABEL).alias("is_fraud"), "score", "prediction")


def labelled_scores(spark: SparkSession, folder: str) -> Iterator[tuple[str, models.LinearModel, DataFrame]]:
    """Every model by name, with the labelled history rows (copies each time) that it can score."""
    for name, model in sorted(models.load_linear_models(read_table(spark, folder, MODEL_TERMS)).items()):
        if model.feature_set == "account":
            rows = account_feature_rows(spark, folder, model)
        else:
            rows = feat.balance_changes(history(spark, folder))
        yield name, model, models.score_rows(rows.where(F.col(LABEL).isNotNull()), model)


def compare_fixed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored, accuracy and flagged rows of every model on all history."""
    results = None
    for name, model, scored in labelled_scores(spark, folder):
        part = scored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("prediction") == F.col(LABEL).cast("double")).cast("int")).alias("accuracy"),
            F.count(F.when(F.col("prediction") == 1.0, F.lit(1))).alias("flagged"),
        ).select(F.lit(name).alias("model_name"), F.lit(model.feature_set).alias("feature_set"), "rows", "accuracy", "flagged")
        results = part if results is None else results.unionByName(part)
    return results


def training_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The account feature set with label per distinct transaction."""
    model = linear_model(spark, folder, ACCOUNT_MODEL)
    categories = [f[len("type_"):] for f in model.features if f.startswith("type_")]
    return feat.distinct_rows(feat.training_features(history(spark, folder), categories))


# Reference SQL (DuckDB dialect) for the queries above, over views named
# after the tables.

_BALANCE_SCORED = """
w AS (
  SELECT max(weight) FILTER (WHERE feature = 'intercept') AS b,
         max(weight) FILTER (WHERE feature = 'amount') AS w1,
         max(weight) FILTER (WHERE feature = 'balance_change_orig') AS w2,
         max(weight) FILTER (WHERE feature = 'balance_change_dest') AS w3
  FROM model_terms WHERE model_name = 'balance_v1'
),
x AS (
  SELECT *, newbalanceOrig - oldbalanceOrg AS bco, newbalanceDest - oldbalanceDest AS bcd FROM txn_history
),
scored AS (
  SELECT x.*, b + w1 * amount + w2 * bco + w3 * bcd AS score FROM x, w
  WHERE isfinite(amount) AND isfinite(bco) AND isfinite(bcd)
),
pred AS (
  SELECT *, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction, 1 / (1 + exp(-score)) AS probability
  FROM scored
)
"""

PREDICT_HISTORY_FIXED_MODEL_SQL = (
    "WITH " + _BALANCE_SCORED + "SELECT DISTINCT txn_id, step, amount, isFraud AS is_fraud, score, prediction FROM pred"
)

FLAG_HISTORY_TRANSACTIONS_SQL = (
    "WITH "
    + _BALANCE_SCORED
    + "SELECT DISTINCT txn_id, type, amount, nameOrig, nameDest, probability FROM pred WHERE probability > 0.5"
)

CONFUSION_COUNTS_UNBALANCED_SQL = (
    "WITH "
    + _BALANCE_SCORED
    + """,
c AS (
  SELECT count(*) FILTER (WHERE prediction = 1 AND isFraud = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND isFraud = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND isFraud = 0) AS tn
  FROM pred WHERE isFraud IS NOT NULL
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""
)

PREDICTION_REPORT_BY_TYPE_SQL = (
    "WITH "
    + _BALANCE_SCORED
    + """
SELECT type, count(*) AS rows, count(*) FILTER (WHERE prediction = 1) AS flagged,
       coalesce(sum(amount) FILTER (WHERE prediction = 1), 0) AS flagged_amount,
       count(*) FILTER (WHERE prediction = 1 AND isFraud = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND isFraud = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND isFraud = 1) AS fn,
       count(*) FILTER (WHERE prediction = 0 AND isFraud = 0) AS tn
FROM pred GROUP BY type
"""
)

_ACCOUNT_ROWS = """
o AS (SELECT nameOrig, count(*) AS orig_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_orig
      FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
d AS (SELECT nameDest, count(*) AS dest_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_dest
      FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest),
f AS (
  SELECT h.txn_id, h.isFraud, h.step, h.amount, h.oldbalanceOrg, h.newbalanceOrig, h.oldbalanceDest,
         h.newbalanceDest, coalesce(o.orig_freq, 0) AS orig_freq, coalesce(d.dest_freq, 0) AS dest_freq,
         coalesce(o.mean_orig, 0) AS mean_orig, coalesce(d.mean_dest, 0) AS mean_dest,
         CAST(coalesce(h.type = 'CASH_IN', false) AS INT) AS type_CASH_IN,
         CAST(coalesce(h.type = 'CASH_OUT', false) AS INT) AS type_CASH_OUT,
         CAST(coalesce(h.type = 'DEBIT', false) AS INT) AS type_DEBIT,
         CAST(coalesce(h.type = 'PAYMENT', false) AS INT) AS type_PAYMENT,
         CAST(coalesce(h.type = 'TRANSFER', false) AS INT) AS type_TRANSFER
  FROM txn_history h LEFT JOIN o ON h.nameOrig = o.nameOrig LEFT JOIN d ON h.nameDest = d.nameDest
)
"""

TRAINING_FEATURE_TABLE_SQL = "WITH " + _ACCOUNT_ROWS + "SELECT DISTINCT * FROM f"

_ACCOUNT_SCORED = (
    _ACCOUNT_ROWS
    + """,
ma AS (SELECT feature, weight FROM model_terms WHERE model_name = 'account_v1'),
wa AS (SELECT
  max(weight) FILTER (WHERE feature = 'intercept') AS b,
  max(weight) FILTER (WHERE feature = 'step') AS w_step,
  max(weight) FILTER (WHERE feature = 'amount') AS w_amount,
  max(weight) FILTER (WHERE feature = 'oldbalanceOrg') AS w_obo,
  max(weight) FILTER (WHERE feature = 'newbalanceOrig') AS w_nbo,
  max(weight) FILTER (WHERE feature = 'oldbalanceDest') AS w_obd,
  max(weight) FILTER (WHERE feature = 'newbalanceDest') AS w_nbd,
  max(weight) FILTER (WHERE feature = 'orig_freq') AS w_of,
  max(weight) FILTER (WHERE feature = 'dest_freq') AS w_df,
  max(weight) FILTER (WHERE feature = 'mean_orig') AS w_mo,
  max(weight) FILTER (WHERE feature = 'mean_dest') AS w_md,
  max(weight) FILTER (WHERE feature = 'type_CASH_IN') AS w_t1,
  max(weight) FILTER (WHERE feature = 'type_CASH_OUT') AS w_t2,
  max(weight) FILTER (WHERE feature = 'type_DEBIT') AS w_t3,
  max(weight) FILTER (WHERE feature = 'type_PAYMENT') AS w_t4,
  max(weight) FILTER (WHERE feature = 'type_TRANSFER') AS w_t5
  FROM ma),
ascored AS (
  SELECT f.*, b + w_step * step + w_amount * amount + w_obo * oldbalanceOrg + w_nbo * newbalanceOrig
         + w_obd * oldbalanceDest + w_nbd * newbalanceDest + w_of * orig_freq + w_df * dest_freq
         + w_mo * mean_orig + w_md * mean_dest + w_t1 * type_CASH_IN + w_t2 * type_CASH_OUT
         + w_t3 * type_DEBIT + w_t4 * type_PAYMENT + w_t5 * type_TRANSFER AS score
  FROM f, wa
  WHERE step IS NOT NULL AND isfinite(amount) AND isfinite(oldbalanceOrg) AND isfinite(newbalanceOrig)
    AND isfinite(oldbalanceDest) AND isfinite(newbalanceDest) AND isfinite(mean_orig) AND isfinite(mean_dest)
),
apred AS (SELECT *, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction FROM ascored)
"""
)

SCORE_HISTORY_ACCOUNT_MODEL_SQL = (
    "WITH " + _ACCOUNT_SCORED + "SELECT DISTINCT txn_id, isFraud AS is_fraud, score, prediction FROM apred"
)

_BALANCE_V2 = _BALANCE_SCORED.replace("balance_v1", "balance_v2").replace("pred AS", "pred2 AS")
_BALANCE_V2 = _BALANCE_V2.replace("w AS (", "w2 AS (").replace("x AS (", "x2 AS (").replace("scored AS (", "scored2 AS (")
_BALANCE_V2 = _BALANCE_V2.replace("FROM x, w", "FROM x2, w2").replace("SELECT x.*", "SELECT x2.*")
_BALANCE_V2 = _BALANCE_V2.replace("FROM scored\n", "FROM scored2\n")

COMPARE_FIXED_MODELS_SQL = (
    "WITH "
    + _BALANCE_SCORED
    + ","
    + _BALANCE_V2
    + ","
    + _ACCOUNT_SCORED
    + """
SELECT 'account_v1' AS model_name, 'account' AS feature_set, count(*) AS rows,
       avg(CAST(prediction = isFraud AS INT)) AS accuracy, count(*) FILTER (WHERE prediction = 1) AS flagged
FROM apred WHERE isFraud IS NOT NULL
UNION ALL
SELECT 'balance_v1', 'balance', count(*), avg(CAST(prediction = isFraud AS INT)), count(*) FILTER (WHERE prediction = 1)
FROM pred WHERE isFraud IS NOT NULL
UNION ALL
SELECT 'balance_v2', 'balance', count(*), avg(CAST(prediction = isFraud AS INT)), count(*) FILTER (WHERE prediction = 1)
FROM pred2 WHERE isFraud IS NOT NULL
"""
)
