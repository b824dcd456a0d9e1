"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY = "txn_history"
CSV_LINES = "csv_lines"
MESSAGES = "txn_messages"
PREDICTION_STORE = "prediction_store"
MODEL_TERMS = "model_terms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter push-down."""
    return spark.read.parquet(table_path(folder, name))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)
