"""Licence scan: whole texts and whole lines looked up among known licences.

A text is brought to a canonical form, so that copies of one licence differ in
nothing: copyright lines go, case and punctuation are levelled, and spellings
that differ between English variants (``licence`` and ``license``,
``organisation`` and ``organization``, ``favour`` and ``favor``) fold into one.
The digest of the canonical form is joined to the digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.license_texts import LICENSES
from txnscore.llm.storage import saved

# A line that opens with a copyright mark, after anything but letters and digits.  The word
# alone is no mark: licences speak of copyright holders, and may be wrapped before the word.
# With a capital and a name or a blank to fill in after it, it is one, with or without a year.
_NAMED = r"(?-i:Copyright[ \t]+(?:[Tt]he[ \t]+)?(?!(?:Holder|Owner|Licen[cs]e|Notice|Law|Act|Right|Statement|Treat(?:y|ie))s?\b)[\p{Lu}\[{<])"
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|\d{4}|by\b|:)|" + _NAMED + r"|\(c\)|©|all rights reserved)[^\n]*$"
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Lower case, with c and z folded into s.
_FOLDED = "absdefghijklmnopqrstuvwxys"


def canonical_lines(text: Column) -> Column:
    """The canonical form of every line that has letters or digits."""
    bare = F.translate(F.regexp_replace(text, COPYRIGHT_LINE, ""), _UPPER + "cz", _FOLDED + "ss")
    folded = F.replace(F.replace(bare, F.lit("our"), F.lit("or")), F.lit("dgement"), F.lit("dgment"))
    plain = F.regexp_replace(folded, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    """Digest of canonical lines, whichever way they were wrapped."""
    return F.sha2(F.array_join(lines, " "), 256)


def known_licenses(spark: SparkSession, more: DataFrame | None = None) -> DataFrame:
    """``digest, license``: the built-in licences and notices and those of ``more`` (``license, text``).

    Of names with one canonical text the first in order is used.  Null and
    empty texts are left out.
    """
    texts = spark.createDataFrame(LICENSES, "license string, text string")
    texts = texts if more is None else texts.unionByName(more.select("license", "text"))
    lines = texts.where(F.col("license").isNotNull()).select("license", canonical_lines(F.col("text")).alias("lines"))
    return lines.where(F.size("lines") > 0).groupBy(digest(F.col("lines")).alias("digest")).agg(F.min("license").alias("license"))


def scan(docs: DataFrame, more: DataFrame | None = None, max_broadcast: int = 1_000_000) -> DataFrame:
    """``doc_id, license, notices`` for every document, over its whole text.

    ``license`` names the licence that the entire text is, or is null;
    ``notices`` lists, in order of name, the known notices that stand as whole
    lines in it.  Null and empty texts have neither.  Each repeated row gets
    its result.  Known licences are sent to every executor if there are at
    most ``max_broadcast``.
    """
    known = saved(known_licenses(docs.sparkSession, more), "licenses")
    known = F.broadcast(known) if known.count() <= max_broadcast else known
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), canonical_lines(F.col("text")).alias("lines"))
    # The entire text is one unit of a document, each line another.
    whole = F.struct(F.lit(True).alias("entire"), digest(F.col("lines")).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("entire"), F.sha2(line, 256).alias("digest")))
    units = texts.where(F.size("lines") > 0).select("doc_id", "text_hash", F.explode(F.concat(F.array(whole), each)).alias("unit"))
    hits = units.select("doc_id", "text_hash", "unit.*").join(known, "digest").groupBy("doc_id", "text_hash")
    found = hits.agg(
        F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("notices"),
    )
    found = saved(found, "license-hits").withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, same, "left")
    return rows.select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
