"""Named queries over the stored predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import models
from txnscore.sources.predictions import read_predictions
from txnscore.sources.tables import PREDICTION_STORE, read_table


def read_stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions in the four-column shape plus the transaction id."""
    return read_predictions(read_table(spark, folder, PREDICTION_STORE))


def stored_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: rows, flagged rows and amount, confusion counts, recall."""
    from pyspark.sql import functions as F

    store = read_table(spark, folder, PREDICTION_STORE)
    report = models.prediction_report(store, ["model_version"], label="is_fraud")
    return report.withColumn("recall", models.ratio(F.col("tp"), F.col("tp") + F.col("fn")))


# Reference SQL (DuckDB dialect) for the queries above.

READ_STORED_PREDICTIONS_SQL = """
SELECT txn_id, step, amount, is_fraud, prediction FROM prediction_store
"""

STORED_PREDICTION_REPORT_SQL = """
WITH r AS (
  SELECT model_version, count(*) AS rows, count(*) FILTER (WHERE prediction = 1) AS flagged,
         coalesce(sum(amount) FILTER (WHERE prediction = 1), 0) AS flagged_amount,
         count(*) FILTER (WHERE prediction = 1 AND is_fraud = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND is_fraud = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND is_fraud = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND is_fraud = 0) AS tn
  FROM prediction_store GROUP BY model_version
)
SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM r
"""
