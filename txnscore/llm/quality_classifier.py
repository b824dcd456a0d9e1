"""Quality classifier: logistic regression over hashed word n-grams.

A text becomes a sparse vector of hashed n-grams of its words and of its word
shapes (letter case, digits and attached symbols, runs collapsed, so ``Word,``
is ``Aa,``).  A word equal to the one before it counts as a mark of its own,
which makes repetition visible for words never seen in training.  The weights
are learned with follow-the-regularised-leader (FTRL-proximal) updates, one
document at a time, in several shards whose weights are averaged.  A score is
the logistic of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.labels import labelled_sample
from txnscore.llm.words import mix, word_hashes

# Letters by case, digits, and every byte of other alphabets as a small letter;
# continuation bytes of UTF-8 are deleted.
_SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b >= 0x80 else b
    for b in range(256)
)
_CONTINUATION = bytes(range(0x80, 0xC0))
_AGAIN = np.uint64(0x51ED270B)
_ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _shapes(text: bytes) -> list[bytes]:
    """Words of the text as shapes, with runs of one character collapsed."""
    codes = np.frombuffer(text.translate(_SHAPE, _CONTINUATION), np.uint8)
    first = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=first[1:])
    return codes[first].tobytes().split()


def grams(text: bytes | None, bits: int) -> np.ndarray:
    """The feature number below ``2**bits`` of every n-gram of the text, repeats included."""
    text = text or b""
    words = word_hashes(text.split())
    if not len(words):
        return np.empty(0, np.int64)
    shapes = word_hashes(_shapes(text))
    pairs = np.where(words[1:] == words[:-1], _AGAIN, words[:-1] * _ORDERS[0] + words[1:])
    shape_pairs = shapes[:-1] * _ORDERS[0] + shapes[1:]
    found = np.concatenate([words, pairs * _ORDERS[1], shapes * _ORDERS[2], mix(shape_pairs)])
    return (mix(found) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """A constant term and the weights of ``2**bits`` hashed features.

    A feature's value is its share of a text's n-grams, so the sparse dot
    product is the mean weight over the n-grams.
    """

    bits: int
    constant: float
    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        found = grams(text, self.bits)
        total = self.constant + (float(self.weights[found].mean(dtype="float64")) if len(found) else 0.0)
        return float(_logistic(total))


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ftrl(examples: Iterator[tuple[bytes, int]], bits: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights after one FTRL-proximal update per example, in the order given.

    The last weight is the constant term's.
    """
    z, n = np.zeros(2**bits + 1), np.zeros(2**bits + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - l1, 0)
        return -shrunk / ((beta + np.sqrt(ni)) / alpha + l2)

    for text, label in examples:
        found, counts = np.unique(grams(text, bits), return_counts=True)
        i = np.append(found, 2**bits)
        x = np.append(counts / max(counts.sum(), 1), 1.0)
        w = weights(z[i], n[i])
        g = (_logistic(w @ x) - label) * x
        z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
        n[i] += g * g
    return weights(z, n)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    where: Column | None = None,
    max_rows: int = 20_000,
    rows_per_shard: int = 2_500,
    bits: int = 18,
    alpha: float = 10.0,
    beta: float = 1.0,
    l1: float = 0.0,
    l2: float = 0.01,
) -> Model:
    """Learn from at most ``max_rows`` labelled documents, restricted by ``where`` on ``doc_id``.

    Each shard of about ``rows_per_shard`` documents is learned in one task
    that holds one batch of texts and the weights; the driver receives at most
    ``2**bits`` averaged weights.  Without labelled documents all weights are
    0 and every score is 0.5.
    """
    shards = -(-max_rows // rows_per_shard)
    sample = labelled_sample(docs, labels, label, max_rows, where)
    sample = sample.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
        F.xxhash64("doc_id", F.lit(1)).alias("turn"),
        F.col("text").cast("binary").alias("text"),
        "label",
    )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0

        def examples() -> Iterator[tuple[bytes, int]]:
            nonlocal seen
            for batch in batches:
                seen += len(batch)
                yield from zip(batch["text"], batch["label"])

        w = ftrl(examples(), bits, alpha, beta, l1, l2)
        used = np.flatnonzero(w)
        if seen:
            yield pd.DataFrame({"place": np.append(used, -1), "weight": np.append(w[used] * seen, seen)})

    parts = sample.repartition(shards, "shard").sortWithinPartitions("turn").drop("shard", "turn")
    summed = parts.mapInPandas(learn, "place bigint, weight double").groupBy("place").agg(F.sum("weight").alias("weight"))
    table = summed.toPandas()
    seen = table.loc[table["place"] < 0, "weight"].sum()
    weights = np.zeros(2**bits + 1)
    table = table[table["place"] >= 0]
    weights[table["place"]] = table["weight"] / max(seen, 1)
    return Model(bits, float(weights[-1]), weights[:-1].astype(np.float32))


def with_score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability of label 1 to every document, over its whole text.

    Null and empty texts get the score of the constant term.  A column named
    ``into`` is replaced.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, F.pandas_udf(score, "double")(F.col(text).cast("binary")))
