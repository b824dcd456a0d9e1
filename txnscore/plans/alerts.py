"""Named queries on fraud alerts: where to set their threshold, and which belong together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import cases, thresholds
from txnscore.operators import features as feat
from txnscore.plans.fixed_models import BALANCE_MODEL, THRESHOLD, labelled_scores, linear_model, scored_history
from txnscore.schema import EVENT_TIME, ID, LABEL
from txnscore.session import run_folder
from txnscore.sources.tables import MODEL_TERMS, read_table

# Transactions before this time choose a threshold, later ones test it.
CHOICE_ENDS = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def choose_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """For every model, the threshold with the best F1 on earlier history, tested on later history."""
    parts = [scored.select(F.lit(name).alias("model_name"), EVENT_TIME, LABEL, "score") for name, _, scored in labelled_scores(spark, folder)]
    best = thresholds.best_thresholds(reduce(DataFrame.unionByName, parts), F.col(EVENT_TIME) < F.lit(CHOICE_ENDS))
    # A model that can score no row is listed too.
    return read_table(spark, folder, MODEL_TERMS).select("model_name").distinct().join(best, "model_name", "left")


def group_alerts_into_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of balance_v1 that shared accounts link, one row per case; the case of every alert is stored."""
    scored = scored_history(spark, folder, linear_model(spark, folder, BALANCE_MODEL))
    alerts = feat.distinct_rows(scored.where(F.col("probability") > THRESHOLD))
    stored = f"{run_folder(spark, 'group_alerts_into_cases')}/alert_cases"
    cases.link_cases(alerts.select(ID, EVENT_TIME, "amount", "nameOrig", "nameDest", LABEL)).write.parquet(stored)
    return cases.case_report(spark.read.parquet(stored))
