"""Named jobs over a folder of corpus tables, each by one operator with production settings.

A folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import (
    decontamination,
    license_scan,
    ngram_join,
    packing,
    personal_spans,
    quality_classifier,
    quality_rules,
    ranked_search,
    token_counts,
    token_files,
    warc,
)
from txnscore.llm.checksums import with_ids_crc32
from txnscore.llm.storage import saved
from txnscore.session import run_folder
from txnscore.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.fit(docs, read_table(spark, folder, "labels"))
    judged = quality_rules.judge(docs, rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"statistics.{c}" for c in counts], "base_failed", "kept", "failed_rule")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return ngram_join.similar_components(read_table(spark, folder, "documents"), size=3, percent=90)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as ORC token files and list each document's place and checksum in them."""
    path = run_folder(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), path, end_id=0)
    return with_ids_crc32(token_files.read_tokens(spark, path))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = decontamination.report(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are licence texts, and the licence notices that others carry."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token pieces, each with its place in training sequences and the checksum of its ids."""
    packed = with_ids_crc32(pack_documents(read_table(spark, folder, "documents")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and give every piece, with its ids, a place in sequences of 4096 tokens."""
    pieces = packing.tokenize(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)
    # Stored first, so that only the workers that encode texts load the tokenizer and its memory of words.
    return packing.pack(saved(pieces, "pieces"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sequence."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels"), where=~held_out)
    scored = quality_classifier.with_score(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC files, copies as revisits, and list the records read back."""
    files = warc.write_archives(read_table(spark, folder, "pages"), run_folder(spark, "warc"))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return ranked_search.search(docs, benchmark, top=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = personal_spans.find(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span["certain"])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == F.lit(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_spans.KINDS], F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")
    )
