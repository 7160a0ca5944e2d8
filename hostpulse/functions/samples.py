"""Parsing of sample JSON into typed fields, inside the JVM.

A sample record's value is a JSON object such as
``{"id": 1, "name": "mem.used", "hostname": "h", "value": 57, "timestamp": 1, "timenew": 2}``
with keys in any order.  Producers also quote numbers (``"57"``), send
decimals, omit keys, truncate the text or send other objects entirely.

Every field is read as text first: ``from_json`` with string fields keeps a
quoted number without its quotes and a JSON number as written, so one regular
expression decides what counts as an integer and ``try_cast`` turns it into a
``bigint`` (an integer too large for 64 bits also fails the test).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The JSON keys a sample may carry.
SAMPLE_KEYS = ("id", "name", "hostname", "value", "timestamp", "timenew")
# Keys that must be present and not null for a sample to be usable.
REQUIRED_KEYS = ("id", "name", "hostname", "value")
# Keys that must hold integers for a sample to be usable.
INTEGER_KEYS = ("id", "value")

CORRUPT_FIELD = "_corrupt_record"
INTEGER_TEXT = r"\A-?[0-9]+\z"

SAMPLE_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in SAMPLE_KEYS])

REJECT_MALFORMED = "malformed"
REJECT_MISSING = "missing"
REJECT_NOT_INTEGER = "not_integer"


def wrapped(value: Column, item: T.StructType = SAMPLE_TEXT) -> Column:
    """The value parsed as the only element of a list, followed by a mark.

    Text after a complete object, a stray bracket or a second object then breaks
    the list or the mark.
    """
    schema = T.StructType([T.StructField("w", T.ArrayType(item)), T.StructField("end", T.IntegerType()),
                           T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"w":['), value, F.lit('],"end":1}')), schema,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_whole(parsed: Column, value: Column) -> Column:
    """Whether a :func:`wrapped` value is one complete JSON object."""
    whole = (parsed[CORRUPT_FIELD].isNull() & (parsed["end"] == 1) & (F.size(parsed["w"]) == 1)
             & F.get(parsed["w"], F.lit(0)).isNotNull() & value.rlike(r"\A\s*\{"))
    return F.coalesce(whole, F.lit(False))


def sample_text(parsed: Column, value: Column) -> Column:
    """The sample's fields as text; the corrupt field holds a value that is not one JSON object."""
    return F.struct(*[F.get(parsed["w"], F.lit(0))[k].alias(k) for k in SAMPLE_KEYS],
                    F.when(~is_whole(parsed, value), F.coalesce(value, F.lit(""))).alias(CORRUPT_FIELD))


def with_parsed(df: DataFrame, value: str = "value", out: str = "_j") -> DataFrame:
    """Add column ``out``: the sample text struct of ``value``, parsed once per row.

    The struct is produced by a one-element generator rather than a plain
    projection.  Filters on its fields then stay above it, instead of being
    pushed below a projection and repeating the parse once per field they
    name.
    """
    holder = F.struct(wrapped(F.col(value)).alias("_wrapped"))
    return (df.select("*", F.inline(F.array(holder)))
            .withColumn(out, sample_text(F.col("_wrapped"), F.col(value))).drop("_wrapped"))


def integer_or_null(text: Column) -> Column:
    """``bigint`` of a text that is an optional minus sign and digits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_malformed(parsed: Column) -> Column:
    """True when the record is not one JSON object (null, truncated, array ...)."""
    return parsed.isNull() | parsed.getField(CORRUPT_FIELD).isNotNull()


def reject_reason(parsed: Column, required=REQUIRED_KEYS, integers=INTEGER_KEYS) -> Column:
    """Why a record cannot be used, or null when it is a good sample."""
    missing = F.lit(False)
    for key in required:
        missing = missing | parsed.getField(key).isNull()
    not_integer = F.lit(False)
    for key in integers:
        not_integer = not_integer | integer_or_null(parsed.getField(key)).isNull()
    return (F.when(is_malformed(parsed), F.lit(REJECT_MALFORMED))
            .when(missing, F.lit(REJECT_MISSING))
            .when(not_integer, F.lit(REJECT_NOT_INTEGER)))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(ts)
