"""Uploaded transaction CSV files, given as one row per physical line.

Input rows are ``file_name, line_no, line`` (line 1 of a file is its header).
Parsing is column expressions on each line, joined to its file's header, so
lines of one file spread over many tasks and a very large file never lands
in a single task:

* a byte order mark at the start of the header and a trailing carriage
  return belong to no field; blank lines are skipped;
* fields are comma-separated with double-quote quoting (``""`` inside a
  quoted field is one quote);
* the eleven transaction fields bind by header name; other columns are
  ignored, fields a line lacks are missing;
* numbers convert strictly: integers are optionally signed digits within 32
  bits, doubles are decimal or exponent numbers or NaN/Infinity, both after
  trimming white space; strings are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.functions.numeric import DOUBLE_PATTERN, INT_PATTERN, parse_double, parse_int, parse_long
from txnscore.schema import DOUBLE_FIELDS, FIELD_NAMES, INT_FIELDS
from txnscore.session import materialize

# One field after a leading comma: a quoted field or a run of non-commas.  The
# repeats are possessive: a group that may backtrack recurses once per character.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of CSV files as ``file_name, line_no, line``.

    ``path`` is a file, a folder (with those in it) or a pattern.  A file in a
    folder below ``path`` is named with that folder.  Large files are read in
    splits; a line's number is its place in its split plus the lines of the
    splits before, of which only one row each is summed.
    """
    below = F.substring_index("_metadata.file_path", path.rstrip("/").split("://")[-1] + "/", -1)
    nested = below.contains("/") & (below != F.col("_metadata.file_path"))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.when(nested, below).otherwise(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    key = ["file_path", "split_start"]
    splits = lines.groupBy(key).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*key, "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(offsets, key).select("file_name", number.cast("int").alias("line_no"), "line")


def split_fields(text: Column) -> Column:
    """Array of the unquoted fields of one CSV line."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(t.rlike(r'(?s)^".*"\z'), F.replace(F.regexp_extract(t, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"'))).otherwise(t),
    )


def clean_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without trailing CR and, on line 1, without BOM."""
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return lines.withColumn("text", text)


def bind_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw field texts bound by header name.

    Output: ``file_name, line_no, line, n_fields, n_header, raw_<field>`` per
    non-blank data line.  ``raw_<field>`` is null when the header lacks the
    name or the line is too short to reach it.
    """
    cleaned = clean_text(lines)
    headers = cleaned.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("header"))
    data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file_name", "line_no", "line", split_fields(F.col("text")).alias("tokens")
    )
    bound = data.join(headers, "file_name")
    raw = {}
    for name in FIELD_NAMES:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw[f"raw_{name}"] = F.when(pos > 0, F.try_element_at(F.col("tokens"), pos))
    return bound.select(
        "file_name",
        "line_no",
        "line",
        F.size("tokens").alias("n_fields"),
        F.size("header").alias("n_header"),
        *[c.alias(n) for n, c in raw.items()],
    )


def _typed(name: str) -> Column:
    raw = F.col(f"raw_{name}")
    if name in INT_FIELDS:
        return parse_int(raw)
    if name in DOUBLE_FIELDS:
        return parse_double(raw)
    return raw


def _failed(name: str) -> Column:
    """True when the field is missing or does not convert."""
    return F.col(f"raw_{name}").isNull() | _typed(name).isNull()


def typed_lines(bound: DataFrame) -> DataFrame:
    """The eleven typed fields plus ``bad_fields`` and the strict verdict.

    Adds ``reason``: null for a good line, ``field_count`` when the line has
    fewer fields than its header, else ``bad_number``; and ``bad_field``, the
    first failing field in record order.
    """
    first_bad = F.lit(None).cast("string")
    for name in reversed(FIELD_NAMES):
        first_bad = F.when(_failed(name), F.lit(name)).otherwise(first_bad)
    bad_count = sum((_failed(n).cast("int") for n in FIELD_NAMES), F.lit(0))
    reason = (
        F.when(F.col("n_fields") < F.col("n_header"), F.lit("field_count"))
        .when(first_bad.isNotNull(), F.lit("bad_number"))
    )
    return bound.select(
        "file_name",
        "line_no",
        "line",
        *[_typed(n).alias(n) for n in FIELD_NAMES],
        bad_count.cast("int").alias("bad_fields"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), first_bad).alias("bad_field"),
    )


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Every non-blank data line, unconvertible numbers as null, with ``bad_fields``."""
    return typed_lines(bind_lines(lines)).select("file_name", "line_no", *FIELD_NAMES, "bad_fields")


def validate_files(typed: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines, first bad line and whether it passed."""
    bad = F.col("reason").isNotNull()
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(bad, F.lit(1))).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("passed", F.col("bad_lines") == 0)


def files_with_header_only(lines: DataFrame) -> DataFrame:
    """Files that have a header but no data line (they pass with zero lines)."""
    return lines.where(F.col("line_no") == 1).select("file_name").distinct()


def validation_report(lines: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """:func:`validate_files` over every file, including files without data lines.

    Here and below, pass the stored rows of :func:`typed_lines` as ``typed`` to
    parse the lines once for several results.
    """
    per_file = validate_files(typed_lines(bind_lines(lines)) if typed is None else typed)
    files = files_with_header_only(lines)
    return (
        files.join(per_file, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            F.col("first_bad_line").cast("int").alias("first_bad_line"),
            F.coalesce("passed", F.lit(True)).alias("passed"),
        )
    )


def accepted_lines(lines: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Typed data lines of files in which every data line is good."""
    typed = typed_lines(bind_lines(lines)) if typed is None else typed
    rejected = typed.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return typed.join(rejected, "file_name", "left_anti").select("file_name", "line_no", *FIELD_NAMES)


def split_good_bad(lines: DataFrame, typed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(good typed lines, quarantined lines with file_name, line_no, reason, bad_field, line)."""
    typed = typed_lines(bind_lines(lines)) if typed is None else typed
    good = typed.where(F.col("reason").isNull()).select("file_name", "line_no", *FIELD_NAMES)
    bad = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "bad_field", "line")
    return good, bad


def _narrowest_type(v: Column) -> Column:
    """Aggregate: the narrowest type that fits every non-null text, STRING if there is none."""
    whole = v.rlike(INT_PATTERN)
    fits = {
        "INT": whole & v.try_cast("int").isNotNull(),
        "BIGINT": whole & v.try_cast("bigint").isNotNull(),
        "DOUBLE": v.rlike(DOUBLE_PATTERN),
        "BOOLEAN": F.lower(v).isin("true", "false"),
    }
    return F.coalesce(*[F.when(F.bool_and(F.when(v.isNotNull(), ok)), F.lit(name)) for name, ok in fits.items()], F.lit("STRING"))


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and 1-based header position: the header name and an inferred type.

    A type is inferred from the column's non-empty values (not trimmed) on
    the file's data lines: INT, BIGINT, DOUBLE, BOOLEAN or STRING, the
    narrowest that fits every value; a column without values is STRING.
    """
    cleaned = clean_text(lines)
    header = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(split_fields(F.col("text"))).alias("pos", "column_name")
    )
    values = (
        cleaned.where((F.col("line_no") > 1) & (F.col("text") != ""))
        .select("file_name", F.posexplode(split_fields(F.col("text"))).alias("pos", "v"))
        .where(F.col("v") != "")
    )
    stats = values.groupBy("file_name", "pos").agg(_narrowest_type(F.col("v")).alias("inferred_type"))
    return header.join(stats, ["file_name", "pos"], "left").select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name", F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type")
    )


def typed_table(lines: DataFrame) -> DataFrame:
    """All data lines of all files as one table with inferred column types.

    There is one column per distinct header name (case counts), in order of
    name, and one row per non-blank data line.  Values bind by header name; if
    a header has a name twice, the first counts.  A column that a file or line
    lacks and an empty field are null, and fields beyond the header are left
    out.  Types are those of :func:`infer_types`, over the values of all files.

    The lines are split once and stored, then read for the types and again by
    whoever uses the table.  Header names are collected, as every schema is.
    """
    cleaned = clean_text(lines)
    headers = cleaned.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("header"))
    names = sorted(r["name"] for r in headers.select(F.explode("header").alias("name")).distinct().collect())
    data = cleaned.where((F.col("line_no") > 1) & (F.col("text") != "")).select("file_name", split_fields(F.col("text")).alias("tokens"))
    # Each header says once where the values of every column stand (0: nowhere).
    places = headers.select("file_name", F.array(*[F.array_position("header", F.lit(n)).cast("int") for n in names]).alias("places"))
    place = lambda i: F.get("places", F.lit(i))
    value = lambda i: F.when(place(i) > 0, F.nullif(F.get("tokens", place(i) - 1), F.lit("")))
    texts = materialize(data.join(places, "file_name").select(*[value(i).alias(f"c{i}") for i in range(len(names))]))
    if not names:
        return texts
    types = texts.agg(*[_narrowest_type(F.col(c)).alias(c) for c in texts.columns]).first()
    convert = {
        "INT": lambda v: parse_int(v, trim=False),
        "BIGINT": parse_long,
        "DOUBLE": lambda v: parse_double(v, trim=False),
        "BOOLEAN": lambda v: F.lower(v) == "true",
        "STRING": lambda v: v,
    }
    return texts.select(*[convert[types[c]](F.col(c)).alias(name) for c, name in zip(texts.columns, names)])
