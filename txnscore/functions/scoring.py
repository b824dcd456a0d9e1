"""Linear scoring of a logistic model as plain column arithmetic.

A fitted logistic model is an intercept and one weight per feature.  Scoring
with known weights needs no model object: the score, probability and 0/1
decision are arithmetic expressions that stay inside code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscore.functions.numeric import is_finite


def linear_score(intercept: float, weights: Mapping[str, float], features: Sequence[str]) -> Column:
    """intercept + sum(weight * feature), in feature order."""
    total = F.lit(float(intercept))
    for name in features:
        total = total + F.lit(float(weights[name])) * F.col(name).cast("double")
    return total


def probability(score: Column) -> Column:
    """Logistic function of the score."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def decision(score: Column) -> Column:
    """1.0 when the score is above 0 (probability above one half), else 0.0."""
    return F.when(score > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def all_finite(features: Sequence[str]) -> Column:
    """True when every named feature is present and finite."""
    cond = F.lit(True)
    for name in features:
        cond = cond & is_finite(F.col(name).cast("double"))
    return cond
