"""The store of predictions: read back, and merge fresh scores in by transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.schema import ID, PREDICTION_COLUMNS
from txnscore.sources.keyed_table import merge_keyed

STORE_COLUMNS = PREDICTION_COLUMNS + ["model_version", "scored_at"]


def read_predictions(store: DataFrame) -> DataFrame:
    """The store in the four-column prediction shape plus the transaction id."""
    return store.select(*PREDICTION_COLUMNS)


def merge_predictions(path: str, fresh: DataFrame, model_version: str) -> None:
    """Merge ``fresh`` predictions into the store at ``path``, in place.

    A transaction scored now takes its new values, ``model_version`` and the
    time of scoring; other stored rows stay as they are.
    """
    scored = fresh.select(*PREDICTION_COLUMNS).withColumns({"model_version": F.lit(model_version), "scored_at": F.current_timestamp()})
    merge_keyed(scored.select(*STORE_COLUMNS), path, ID)
