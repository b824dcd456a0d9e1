"""Token counts of a corpus by a SentencePiece model, without its token ids.

No piece of these models has white space inside it other than at its start,
so a text's tokens are those of its pre-tokens: runs of spaces with the word
after them.  Each distinct pre-token of the corpus is counted once, by the
library; the counts are joined to the occurrences in every document and summed.

Frequent pre-tokens make up most of the occurrences.  The most frequent ones,
a fixed number at most, are sent to every executor, so their occurrences are
summed where they are read; only occurrences of the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.storage import saved


def pre_tokens(text: Column) -> Column:
    """The text, led by the space that the models put in front, cut before every run of spaces.

    The models write a space as ``▁`` and take one in a text for a space too.
    """
    return F.split(F.concat(F.lit(" "), text), "(?<=[^ ▁])(?=[ ▁])")


def check_model(model: str) -> None:
    """Refuse a model whose tokens may span pre-tokens or that rewrites its input."""
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto()
    with open(model, "rb") as file:
        spec.ParseFromString(file.read())
    rules = spec.normalizer_spec
    inner = any("▁" in p.piece.lstrip("▁") for p in spec.pieces)
    single = any(p.piece == "▁" for p in spec.pieces)
    if inner or not single or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("this model cannot be counted by pre-token")


def _counted(vocabulary: DataFrame, model: str) -> DataFrame:
    """Add ``pieces``, the number of tokens of each pre-token."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        for tokens in batches:
            # The library adds the first space itself, but none to an empty text.
            counts = [len(ids) for ids in processor.encode([t[1:] for t in tokens], num_threads=1)]
            yield pd.Series([n if len(t) > 1 else 1 for t, n in zip(tokens, counts)], dtype="int64")

    return vocabulary.withColumn("pieces", F.pandas_udf(count, "bigint")("pre_token"))


def _frequency_bound(vocabulary: DataFrame, most: int) -> int:
    """The least frequency at which no more than ``most`` short pre-tokens qualify.

    Frequencies are grouped by their power of two, so a few dozen rows reach
    the driver.
    """
    level = F.floor(F.log2("occurrences")).cast("int")
    sizes = vocabulary.groupBy(level.alias("level")).count().collect()
    total, bound = 0, 1 << 62
    for row in sorted(sizes, key=lambda r: -r["level"]):
        total += row["count"]
        if total > most:
            break
        bound = 1 << row["level"]
    return bound


def count_tokens(docs: DataFrame, model: str, broadcast_rows: int = 200_000, longest_shared: int = 64) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row, over its whole text.

    Null and empty texts have 0 of both.  Repeated rows each get their count.
    ``broadcast_rows`` pre-tokens of up to ``longest_shared`` characters may be
    sent to every executor; the result does not depend on either.
    """
    check_model(model)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A document is known by its id and text, so rows that repeat an id stay apart.
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = keyed.where(F.col("text") != "").select(
        "doc_id", "text_hash", F.posexplode(pre_tokens(F.col("text"))).alias("position", "pre_token")
    )
    vocabulary = found.groupBy("pre_token").agg(F.count(F.lit(1)).alias("occurrences"))
    vocabulary = saved(_counted(vocabulary, model), "pre-tokens")

    shared = (F.col("occurrences") >= _frequency_bound(vocabulary, broadcast_rows)) & (
        F.length("pre_token") <= longest_shared
    )
    frequent = F.broadcast(vocabulary.where(shared).select("pre_token", "pieces"))
    marked = found.join(frequent, "pre_token", "left")
    by_document = ["doc_id", "text_hash"]
    # Equal rows share a key; each adds one first pre-token, which tells how many there are.
    sums = [F.sum("pieces").alias("pieces"), F.sum((F.col("position") == 0).cast("bigint")).alias("copies")]
    common = marked.where(F.col("pieces").isNotNull()).groupBy(by_document).agg(*sums)
    rest = marked.where(F.col("pieces").isNull()).drop("pieces")
    rare = rest.join(vocabulary.where(~shared).select("pre_token", "pieces"), "pre_token")
    totals = common.unionByName(rare.groupBy(by_document).agg(*sums)).groupBy(by_document)
    totals = totals.agg((F.sum("pieces") / F.sum("copies")).cast("bigint").alias("pieces"))
    return keyed.select(*by_document, F.octet_length("text").cast("bigint").alias("n_bytes")).join(
        totals.withColumnRenamed("doc_id", "counted_id").withColumnRenamed("text_hash", "counted_hash"),
        F.col("doc_id").eqNullSafe(F.col("counted_id")) & (F.col("text_hash") == F.col("counted_hash")),
        "left",
    ).select("doc_id", "n_bytes", F.coalesce("pieces", F.lit(0)).cast("bigint").alias("n_tokens"))
