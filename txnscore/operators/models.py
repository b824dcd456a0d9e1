"""Scoring with known logistic coefficients, and the reports built on scores.

A model in the ``model_terms`` table is one row per term: the intercept at
position 0, then one weight per feature in feature order.  Coefficients are
the only thing collected to the driver (a handful of numbers per model).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.scoring import all_finite, decision, linear_score, probability


@dataclass(frozen=True)
class LinearModel:
    """Intercept and ordered feature weights of a logistic model."""

    name: str
    feature_set: str
    intercept: float
    features: tuple[str, ...]
    weights: dict = field(hash=False, compare=False)

    def score(self) -> Column:
        return linear_score(self.intercept, self.weights, self.features)

    def scorable(self) -> Column:
        return all_finite(self.features)


def load_linear_models(terms: DataFrame) -> dict[str, LinearModel]:
    """Every model in a terms table, keyed by model name; filter the table to load fewer."""
    rows = terms.orderBy("model_name", "position").collect()
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["model_name"], []).append(r)
    models = {}
    for name, rs in grouped.items():
        intercept = next((r["weight"] for r in rs if r["position"] == 0), 0.0)
        feats = [r for r in rs if r["position"] != 0]
        models[name] = LinearModel(
            name=name,
            feature_set=rs[0]["feature_set"],
            intercept=float(intercept),
            features=tuple(r["feature"] for r in feats),
            weights={r["feature"]: float(r["weight"]) for r in feats},
        )
    return models


def load_linear_model(terms: DataFrame, name: str) -> LinearModel:
    models = load_linear_models(terms.where(F.col("model_name") == F.lit(name)))
    if name not in models:
        raise KeyError(f"model {name!r} not found in terms table")
    return models[name]


def score_rows(df: DataFrame, model: LinearModel, keep_unscorable: bool = False) -> DataFrame:
    """Add ``score``, ``probability`` and ``prediction`` (1.0 when score > 0).

    Rows whose features are null, NaN or infinite are dropped unless
    ``keep_unscorable``, in which case their outputs are null.
    """
    ok = model.scorable()
    s = model.score()
    if keep_unscorable:
        s = F.when(ok, s)
        out = df.withColumn("score", s)
        return out.withColumns(
            {"probability": probability(F.col("score")), "prediction": F.when(ok, decision(F.col("score")))}
        )
    out = df.where(ok).withColumn("score", s)
    return out.withColumns({"probability": probability(F.col("score")), "prediction": decision(F.col("score"))})


def confusion_aggs(prediction: str = "prediction", label: str = "isFraud") -> list[Column]:
    """tp, fp, fn, tn counted over rows with a non-null label."""
    p, y = F.col(prediction), F.col(label)

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return [
        n((p == 1.0) & (y == 1))("tp"),
        n((p == 1.0) & (y == 0))("fp"),
        n((p == 0.0) & (y == 1))("fn"),
        n((p == 0.0) & (y == 0))("tn"),
    ]


def prediction_report(scored: DataFrame, by: Sequence[str], label: str = "isFraud", amount: str = "amount") -> DataFrame:
    """Per group: rows, flagged rows, flagged amount and confusion counts.

    ``flagged_amount`` sums non-null amounts of flagged rows (0 when none);
    the confusion counts only use rows with a non-null label.
    """
    flagged = F.col("prediction") == 1.0
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(flagged, F.lit(1))).alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col(amount))), F.lit(0.0)).cast("double").alias("flagged_amount"),
        *confusion_aggs("prediction", label),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_summary(scored: DataFrame, label: str = "isFraud") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision and recall."""
    counts = scored.where(F.col(label).isNotNull()).agg(*confusion_aggs("prediction", label))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def accuracy_by(scored: DataFrame, by: Sequence[str], label: str = "isFraud") -> DataFrame:
    """Rows and share of rows whose prediction equals the label, per group."""
    hit = (F.col("prediction") == F.col(label).cast("double")).cast("int")
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))


def accuracy_gap(per_split: DataFrame) -> DataFrame:
    """One row: train accuracy, test accuracy and train minus test."""
    train = F.max(F.when(F.col("split") == "train", F.col("accuracy")))
    test = F.max(F.when(F.col("split") == "test", F.col("accuracy")))
    return per_split.agg(train.alias("train_accuracy"), test.alias("test_accuracy")).withColumn(
        "gap", F.col("train_accuracy") - F.col("test_accuracy")
    )
