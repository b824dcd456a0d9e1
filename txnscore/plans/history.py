"""Named queries over the transaction history folder.

Each function takes a session and the folder holding the tables and returns
a DataFrame; they compose the operators and add nothing of their own beyond
choosing inputs and output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import features as feat
from txnscore.operators import profile, windows
from txnscore.schema import ID
from txnscore.sources.tables import history


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the history."""
    return profile.table_shape(history(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each history column with its type and count of present values."""
    return profile.column_profile(history(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History rows per fraud label, largest class first."""
    return profile.class_counts(history(spark, folder))


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of history rows per fraud label."""
    return profile.class_share(history(spark, folder))


def amount_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of amount per label."""
    return profile.amount_summary_by_class(history(spark, folder))


def approx_amount_quartiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based amount quartiles per label with bounded rank error."""
    return profile.approx_amount_quartiles_by_class(history(spark, folder))


def class_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: means of step, amount, balances and account frequencies."""
    df = feat.attach_account_features(history(spark, folder))
    cols = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "orig_freq", "dest_freq"]
    return profile.class_means(df, cols)


def preview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The two history rows first in load order."""
    return profile.preview(history(spark, folder), 2)


def top_accounts_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest paying and receiving accounts."""
    return profile.rank_accounts(history(spark, folder), 10)


def filter_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud rows of the history."""
    return profile.filter_by_label(history(spark, folder), 1)


def origin_account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per paying account: transactions and mean amount."""
    return feat.account_stats(history(spark, folder), "orig")


def destination_account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiving account: transactions and mean amount."""
    return feat.account_stats(history(spark, folder), "dest")


def attach_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with its accounts' frequencies and mean amounts."""
    return feat.attach_account_features(history(spark, folder)).select(
        ID, "orig_freq", "dest_freq", "mean_orig", "mean_dest"
    )


def balance_change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Balance change of both accounts per distinct transaction."""
    df = history(spark, folder).select(ID, "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
    return feat.balance_changes(feat.distinct_rows(df)).select(ID, "balance_change_orig", "balance_change_dest")


def type_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted list of transaction types in code-point order."""
    return feat.type_vocabulary(history(spark, folder))


def one_hot_type(spark: SparkSession, folder: str) -> DataFrame:
    """Type indicators per distinct transaction and category, long form."""
    return feat.one_hot_long(history(spark, folder))


def time_features_from_step(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp, UTC hour and ISO weekday of each transaction's step."""
    df = feat.distinct_rows(history(spark, folder).select(ID, "step"))
    return feat.time_features(df).select(ID, "step", "step_start", "hour_of_day", "day_of_week")


def hourly_account_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per paying account per UTC hour."""
    return windows.windowed_frequency(history(spark, folder), "nameOrig", "1 hour")


def hourly_account_mean_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount per paying account per UTC hour."""
    return windows.windowed_mean_amount(history(spark, folder), "nameOrig", "1 hour")


def sliding_window_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per paying account in 24-hour windows sliding by one hour."""
    return windows.windowed_frequency(history(spark, folder), "nameOrig", "24 hours", "1 hour")


def account_frequency_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a quiet paying account turns busy."""
    return windows.frequency_spikes(windows.daily_counts(history(spark, folder)))


# Reference SQL (DuckDB dialect) stating what each query above returns, over
# views named after the tables.  Tests compare the Spark results with them.

TABLE_SHAPE_SQL = """
SELECT count(*) AS rows, 13 AS columns FROM txn_history
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'txn_id', 'BIGINT', (SELECT count(txn_id) FROM txn_history)),
  (2, 'event_time', 'TIMESTAMP', (SELECT count(event_time) FROM txn_history)),
  (3, 'step', 'INT', (SELECT count(step) FROM txn_history)),
  (4, 'type', 'STRING', (SELECT count(type) FROM txn_history)),
  (5, 'amount', 'DOUBLE', (SELECT count(amount) FILTER (WHERE NOT isnan(amount)) FROM txn_history)),
  (6, 'nameOrig', 'STRING', (SELECT count(nameOrig) FROM txn_history)),
  (7, 'oldbalanceOrg', 'DOUBLE', (SELECT count(oldbalanceOrg) FILTER (WHERE NOT isnan(oldbalanceOrg)) FROM txn_history)),
  (8, 'newbalanceOrig', 'DOUBLE', (SELECT count(newbalanceOrig) FILTER (WHERE NOT isnan(newbalanceOrig)) FROM txn_history)),
  (9, 'nameDest', 'STRING', (SELECT count(nameDest) FROM txn_history)),
  (10, 'oldbalanceDest', 'DOUBLE', (SELECT count(oldbalanceDest) FILTER (WHERE NOT isnan(oldbalanceDest)) FROM txn_history)),
  (11, 'newbalanceDest', 'DOUBLE', (SELECT count(newbalanceDest) FILTER (WHERE NOT isnan(newbalanceDest)) FROM txn_history)),
  (12, 'isFraud', 'INT', (SELECT count(isFraud) FROM txn_history)),
  (13, 'isFlaggedFraud', 'INT', (SELECT count(isFlaggedFraud) FROM txn_history))
) AS t(position, column_name, data_type, non_null)
"""

CLASS_COUNTS_SQL = """
SELECT isFraud, count(*) AS rows FROM txn_history WHERE isFraud IS NOT NULL
GROUP BY isFraud ORDER BY rows DESC, isFraud
"""

CLASS_SHARE_SQL = """
SELECT isFraud, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM txn_history WHERE isFraud IS NOT NULL GROUP BY isFraud
"""

AMOUNT_SUMMARY_BY_CLASS_SQL = """
WITH v AS (
  SELECT isFraud, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a
  FROM txn_history WHERE isFraud IS NOT NULL
)
SELECT isFraud, count(a) AS count, avg(a) AS mean, stddev_samp(a) AS std, min(a) AS min,
       quantile_cont(a, 0.25) AS q25, quantile_cont(a, 0.5) AS q50, quantile_cont(a, 0.75) AS q75,
       max(a) AS max
FROM v GROUP BY isFraud
"""

_ACCOUNT_STATS = """
o AS (SELECT nameOrig, count(*) AS orig_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_orig
      FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
d AS (SELECT nameDest, count(*) AS dest_freq,
             avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_dest
      FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest),
f AS (SELECT h.*, coalesce(o.orig_freq, 0) AS orig_freq, coalesce(d.dest_freq, 0) AS dest_freq,
             coalesce(o.mean_orig, 0) AS mean_orig, coalesce(d.mean_dest, 0) AS mean_dest
      FROM txn_history h LEFT JOIN o ON h.nameOrig = o.nameOrig LEFT JOIN d ON h.nameDest = d.nameDest)
"""

CLASS_FEATURE_MEANS_SQL = (
    "WITH "
    + _ACCOUNT_STATS
    + """
SELECT isFraud,
  avg(step) AS step,
  avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS amount,
  avg(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) AS oldbalanceOrg,
  avg(CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END) AS newbalanceOrig,
  avg(CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END) AS oldbalanceDest,
  avg(CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END) AS newbalanceDest,
  avg(orig_freq) AS orig_freq, avg(dest_freq) AS dest_freq
FROM f WHERE isFraud IS NOT NULL GROUP BY isFraud
"""
)

PREVIEW_FIRST_ROWS_SQL = """
SELECT * FROM txn_history ORDER BY txn_id LIMIT 2
"""

TOP_ACCOUNTS_BY_FREQUENCY_SQL = """
WITH c AS (
  SELECT 'orig' AS role, nameOrig AS account, count(*) AS txn_count FROM txn_history
  WHERE nameOrig IS NOT NULL GROUP BY nameOrig
  UNION ALL
  SELECT 'dest', nameDest, count(*) FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest
), r AS (
  SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY txn_count DESC, account) AS INT) AS rank,
         account, txn_count FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

FILTER_BY_LABEL_SQL = """
SELECT * FROM txn_history WHERE isFraud = 1
"""

ORIGIN_ACCOUNT_STATS_SQL = """
SELECT nameOrig, count(*) AS orig_freq, avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_orig
FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY nameOrig
"""

DESTINATION_ACCOUNT_STATS_SQL = """
SELECT nameDest, count(*) AS dest_freq, avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean_dest
FROM txn_history WHERE nameDest IS NOT NULL GROUP BY nameDest
"""

ATTACH_ACCOUNT_FEATURES_SQL = (
    "WITH " + _ACCOUNT_STATS + "SELECT txn_id, orig_freq, dest_freq, mean_orig, mean_dest FROM f"
)

BALANCE_CHANGE_FEATURES_SQL = """
SELECT DISTINCT txn_id, newbalanceOrig - oldbalanceOrg AS balance_change_orig,
       newbalanceDest - oldbalanceDest AS balance_change_dest
FROM txn_history
"""

TYPE_VOCABULARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INT) AS position
FROM (SELECT DISTINCT type AS category FROM txn_history WHERE type IS NOT NULL)
"""

ONE_HOT_TYPE_SQL = """
WITH t AS (SELECT DISTINCT txn_id, type FROM txn_history),
     v AS (SELECT DISTINCT type AS category FROM txn_history WHERE type IS NOT NULL)
SELECT t.txn_id, v.category, CAST(coalesce(t.type = v.category, false) AS INT) AS indicator
FROM t, v
"""

TIME_FEATURES_FROM_STEP_SQL = """
SELECT DISTINCT txn_id, step,
  to_timestamp(1772323200 + (step - 1) * 3600) AS step_start,
  CAST((step - 1) % 24 AS INT) AS hour_of_day,
  CAST(isodow(DATE '2026-03-01' + CAST(floor((step - 1) / 24) AS INT)) AS INT) AS day_of_week
FROM txn_history
"""

HOURLY_ACCOUNT_FREQUENCY_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       nameOrig, count(*) AS txn_count
FROM (SELECT CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) AS h, nameOrig FROM txn_history
      WHERE nameOrig IS NOT NULL)
GROUP BY h, nameOrig
"""

HOURLY_ACCOUNT_MEAN_AMOUNT_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       nameOrig, avg(a) AS mean_amount
FROM (SELECT CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) AS h, nameOrig,
             CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a
      FROM txn_history WHERE nameOrig IS NOT NULL)
GROUP BY h, nameOrig
"""

SLIDING_WINDOW_FREQUENCY_SQL = """
WITH r AS (
  SELECT CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) AS h, nameOrig
  FROM txn_history WHERE nameOrig IS NOT NULL
), e AS (SELECT h - k AS s, nameOrig FROM r, range(24) AS t(k))
SELECT to_timestamp(s * 3600) AS window_start, to_timestamp(s * 3600 + 86400) AS window_end,
       nameOrig, count(*) AS txn_count
FROM e GROUP BY s, nameOrig
"""

ACCOUNT_FREQUENCY_SPIKES_SQL = """
WITH d AS (
  SELECT nameOrig, CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) AS dn, count(*) AS txn_count
  FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT nameOrig, dn, txn_count,
         coalesce(sum(txn_count) OVER (PARTITION BY nameOrig ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS prior_mean
  FROM d
)
SELECT nameOrig, DATE '1970-01-01' + CAST(dn AS INT) AS day, txn_count, prior_mean
FROM p WHERE txn_count >= 3 AND txn_count > 3 * prior_mean
"""
