"""Benchmark decontamination with Spark functions alone.

Texts are lower-cased (A-Z) and cut into words of letters, digits and
non-ASCII characters.  Every run of ``window`` consecutive words of a benchmark
item is a window; an item of fewer words is one window of its own length.  The
hashes of the distinct windows are joined to those of all windows of the
corpus, and a hit counts only if the words themselves are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.storage import saved

# Separators are all ASCII characters but letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATOR + "+")
    return F.array_remove(parts, "")


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows: ``size, window_hash, window_words, item_ids``."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    found = items.select("item_id", "words", size.alias("size"), starts.alias("start"))
    found = found.select("item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("window_words"))
    return (
        found.groupBy("size", "window_words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window_hash", F.xxhash64("window_words"))
    )


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_broadcast: int = 1_000_000) -> DataFrame:
    """Every occurrence of a benchmark window: ``doc_id, text_hash, start, end, item_ids``.

    ``start`` and ``end`` number the document's words from 0, ``end`` excluded.
    The windows are sent to every executor if there are at most
    ``max_broadcast``; a larger set is joined by a shuffle on the hash.  Rows
    that repeat a document give its hits again.
    """
    wanted = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = [row["size"] for row in wanted.select("size").distinct().collect()]
    wanted = F.broadcast(wanted) if wanted.count() <= max_broadcast else wanted
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    out = None
    for size in sizes or [window]:
        scanned = texts.where(F.size("words") >= size).select(
            "doc_id", "text_hash", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start")
        )
        run = F.slice("words", F.col("start") + 1, size)
        scanned = scanned.select("doc_id", "text_hash", "start", run.alias("run"))
        own = wanted.where(F.col("size") == size)
        same = (F.xxhash64("run") == F.col("window_hash")) & (F.col("run") == F.col("window_words"))
        hits = scanned.join(own, same).select(
            "doc_id", "text_hash", "start", (F.col("start") + size).alias("end"), "item_ids"
        )
        out = hits if out is None else out.unionByName(hits)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each document with hits: ``doc_id, text_hash, spans, n_hit, item_ids``.

    ``spans`` are the hit stretches of words, merged where they touch or
    overlap; ``n_hit`` counts their words and ``item_ids`` is sorted as text.
    """
    key = ["doc_id", "text_hash"]
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    hits = find_hits(docs, benchmark, window).withColumn("opens", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
    hits = hits.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    items = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    spans = hits.groupBy(*key, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), items.alias("item_ids"))
    return spans.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.transform(items, lambda item: item.cast("string"))).alias("item_ids"),
    )


def _beside(rows: DataFrame, docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``rows``, which carry ``doc_id`` and ``text_hash``, with the contamination of their documents."""
    found = saved(contamination(docs, benchmark, window), "contamination")
    found = found.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return rows.join(found, same, "left")


def report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row: ``doc_id, n_words, spans, n_hit, item_ids``; no spans and items where nothing is hit.

    A null text has no words.  Repeated rows are reported each; a repeated
    benchmark item counts once.
    """
    size = F.size(words(F.col("text"))).cast("bigint")
    rows = docs.select("doc_id", size.alias("n_words"), F.xxhash64("text").alias("text_hash"))
    return _beside(rows, docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def clean(docs: DataFrame, benchmark: DataFrame, window: int = 10, drop_percent: int = 50) -> DataFrame:
    """The documents with every hit word cut out; those mostly made of hits are left out.

    A document goes if at least ``drop_percent`` percent of its words are hit.
    Otherwise its hit words are removed with the separators after them.  All
    other text stays as it was, and so do documents without hits.  The columns
    are those of ``docs``, whatever their names.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rows = docs.select(row.alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    joined = _beside(rows, docs, benchmark, window)
    text = F.col("row.text")
    # Each word with the separators after it, so that piece k holds word k.
    pieces = F.regexp_extract_all(text, F.lit(f"{WORD}{SEPARATOR}*"), F.lit(0))
    gap_starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    gap_ends = F.concat(F.col("spans.start"), F.array(F.size(pieces)))
    gaps = F.zip_with(gap_starts, gap_ends, lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), ""))
    cut = F.concat(F.regexp_extract(text, f"^{SEPARATOR}*", 0), F.array_join(gaps, ""))
    hit = F.col("spans").isNotNull()
    kept = joined.where(~hit | (F.col("n_hit") * 100 < F.size(words(text)) * drop_percent))
    columns = [F.when(hit, cut).otherwise(text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return kept.select(*columns)
