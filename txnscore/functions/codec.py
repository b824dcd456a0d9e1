"""JSON encoding and decoding of transaction messages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.numeric import parse_double, parse_int, parse_long, strip_space
from txnscore.schema import MESSAGE_SCHEMA

_CORRUPT = "_corrupt_record"
_CONVERT = {T.IntegerType: parse_int, T.LongType: parse_long, T.DoubleType: parse_double}

_NUMBERS = [f.name for f in MESSAGE_SCHEMA.fields if isinstance(f.dataType, T.NumericType)]
_DOUBLES = [f.name for f in MESSAGE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
_TIMES = [f.name for f in MESSAGE_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)]

# Spark's reader takes the string "NaN" for a number and a number for seconds.  Payloads
# that may hold such a value are read a second time with these fields as variants, which
# know the type each value was written in.  Only such a value can give a number that is
# not finite or, of times, a whole second; then the text is searched for a number as time.
_TIME_AS_NUMBER = r'"(?:{})"\s*:\s*[-0-9]'.format("|".join(_TIMES))
_AS_WRITTEN = T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name in _NUMBERS + _TIMES else f.dataType) for f in MESSAGE_SCHEMA.fields]
)


def payload_to_string(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; invalid bytes become replacement characters."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def encode_json(
    columns: DataFrame, names: Sequence[str] | None = None, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
) -> Column:
    """One JSON object per row of the named columns of ``columns`` (all by default).

    Numbers are unquoted, with NaN and infinities as the literals ``NaN``,
    ``Infinity`` and ``-Infinity``; timestamps are ISO-8601 text; null fields
    are left out.
    """
    members = []
    for name in names or columns.columns:
        if isinstance(columns.schema[name].dataType, T.FractionalType):
            # Spark's own writer would put NaN and infinities in quotes.
            members.append(F.concat(F.lit(json.dumps(name) + ":"), F.col(name).cast("string")))
        else:
            single = F.to_json(F.struct(F.col(name)), {"timestampFormat": timestamp_format})
            members.append(F.when(F.col(name).isNotNull(), F.regexp_extract(single, r"(?s)^\{(.*)\}$", 1)))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def encode_json_bytes(columns: DataFrame, names: Sequence[str] | None = None) -> Column:
    """:func:`encode_json` as UTF-8 bytes, the value of an unkeyed message."""
    return encode_json(columns, names).cast("binary")


def decode_topic_records(
    records: DataFrame, keep: Sequence[str] = ("msg_id", "publish_time"), text_numbers: bool = False
) -> DataFrame:
    """Typed transaction rows from topic records, one per record.

    ``keep`` names record columns carried through.  Adds ``corrupt``, which is
    true when the payload is empty or not exactly one JSON object (then all
    fields are null), or when a value does not fit its field (then that field
    is null): text for a number, ``"NaN"`` included, a fraction or overflow in
    an integer field, a number or unreadable text for a timestamp.  Keys are
    case-sensitive; unknown keys are ignored, with all that is nested in them.

    With ``text_numbers``, a number field that holds a string takes the number
    written in that string, white space around it ignored.
    """
    text = payload_to_string("value")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"}

    def parse(fields: T.StructType, text: Column = text) -> Column:
        # As the only member of another object, a payload with anything after its
        # object is no longer valid.
        wrapped = F.concat(F.lit('{"message":'), text, F.lit("}"))
        return F.from_json(wrapped, T.StructType([T.StructField("message", fields), T.StructField(_CORRUPT, T.StringType())]), options)

    # The parse goes through a one-element generator: later filters on
    # decoded fields cannot be pushed beneath it, so each record is parsed
    # exactly once however many fields and filters use the result.
    parsed = records.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    parse(MESSAGE_SCHEMA).alias("_j"),
                    F.coalesce(~text.rlike(r"^\s*\{"), F.lit(True)).alias("_not_object"),
                    F.col("value").alias("_value"),
                )
            )
        ),
    )

    read = payload_to_string("_value")
    as_written = parse(_AS_WRITTEN, read)
    if not text_numbers:
        whole = reduce(or_, [F.unix_micros(f"_j.message.{name}") % 1_000_000 == 0 for name in _TIMES])
        # The difference of a number that is not finite and itself is NaN.
        odd = reduce(or_, [F.isnan(F.col(f"_j.message.{name}") - F.col(f"_j.message.{name}")) for name in _DOUBLES])
        as_written = F.when(odd | (whole & read.rlike(_TIME_AS_NUMBER)), as_written)
    # Another generator, so that no later use repeats the second reading.
    parsed = parsed.select(*keep, "_j", "_not_object", F.inline(F.array(F.struct(as_written.alias("_w")))))

    read_once = F.col("_w").isNull()

    def written(name: str) -> Column:
        """The kind of JSON value that the field was written as."""
        return F.coalesce(F.schema_of_variant(F.col(f"_w.message.{name}")), F.lit(""))

    def typed(field: T.StructField) -> Column:
        name, value = field.name, F.col(f"_j.message.{field.name}")
        if text_numbers and name in _NUMBERS:
            number = strip_space(F.try_variant_get(F.col(f"_w.message.{name}"), "$", "string"))
            return F.when(written(name) == "STRING", _CONVERT[type(field.dataType)](number)).otherwise(value)
        if name in _TIMES:
            return F.when(read_once | ~written(name).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value)
        return F.when(read_once | (written(name) != "STRING"), value) if name in _DOUBLES else value

    watched = _NUMBERS + _TIMES if text_numbers else _DOUBLES + _TIMES
    absent = F.when(~read_once, F.array(*[written(name).isin("", "VOID") for name in watched]))
    # And a generator again, so that each value is converted once for itself and for the flag.
    values = parsed.select(
        *keep,
        "_not_object",
        F.col(f"_w.{_CORRUPT}" if text_numbers else f"_j.{_CORRUPT}").isNotNull().alias("_misread"),
        F.inline(F.array(F.struct(*[typed(f).alias(f.name) for f in MESSAGE_SCHEMA.fields], absent.alias("_absent")))),
    )
    lost = reduce(or_, [~F.col("_absent")[i] & F.col(name).isNull() for i, name in enumerate(watched)])
    order = ["txn_id", "event_time"] + [f.name for f in MESSAGE_SCHEMA.fields if f.name not in ("txn_id", "event_time")]
    return values.select(
        *keep,
        *[F.when(~F.col("_not_object"), F.col(name)).alias(name) for name in order],
        (F.col("_not_object") | F.col("_misread") | (F.col("_absent").isNotNull() & lost)).alias("corrupt"),
    )
