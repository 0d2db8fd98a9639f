"""Decode queue payloads into typed event columns.

One ``from_json`` call per record parses the payload with an all-string
schema, so quoted numbers, bare numbers and booleans all arrive as text and
are then typed leniently with native expressions. Records that cannot be read
stay in the output, flagged ``corrupt`` with every payload column NULL, so row
counts are preserved and downstream filters simply never accept them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import lenient_bigint, lenient_boolean
from reelpulse.schemas import PAYLOAD_FIELDS, RECORD_COLUMNS

CORRUPT_FIELD = "_corrupt_record"

PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in PAYLOAD_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())]
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_payload(value: Column) -> Column:
    """The payload as a struct of text fields plus the corrupt-record text."""
    return F.from_json(value, PAYLOAD_TEXT_SCHEMA, JSON_OPTIONS)


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """``df`` plus the struct ``parsed`` as column ``name``, computed once per row.

    The struct comes out of a one-row ``inline`` generator. Filters written
    against the decoded fields then stay above the parse: without the
    generator the optimizer would push them below it and inline the parse into
    every predicate, parsing each payload several times.
    """
    return df.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(parsed.alias(name)))))


def _typed(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return lenient_bigint(text)
    if kind == "boolean":
        return lenient_boolean(text)
    return text


def is_one_json_value(value: Column) -> Column:
    """True for the text of exactly one JSON value; text after it makes it false."""
    # as an element of an array, one value makes it one longer, and anything else breaks it
    length = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]")))
    return length.eqNullSafe(F.lit(2))


def corrupt_flag(value: Column, parsed: Column) -> Column:
    """True when the payload is unreadable or its ``rectime`` is not an integer."""
    rectime = parsed.getField("rectime")
    bad_rectime = rectime.isNotNull() & (
        ~rectime.rlike(_INTEGER_TEXT) | rectime.try_cast("bigint").isNull())
    return (value.isNull() | parsed.isNull()
            | parsed.getField(CORRUPT_FIELD).isNotNull() | bad_rectime
            | ~is_one_json_value(value))


def decode_events(records: DataFrame, keep_raw: bool = False,
                  passthrough: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Typed events from queue records with a ``value`` payload column.

    Output: the ``passthrough`` record columns, the payload columns of
    ``schemas.PAYLOAD_FIELDS`` and ``corrupt``. With ``keep_raw`` the raw
    ``value`` text is kept as well, so custom jobs can reach fields the typed
    decode does not carry.
    """
    parsed = with_parsed(records, parse_payload(F.col("value")), "_payload")
    # every payload column depends on the flag
    flagged = with_parsed(parsed, corrupt_flag(F.col("value"), F.col("_payload")), "corrupt")
    payload_cols = [
        F.when(~F.col("corrupt"), _typed(F.col("_payload").getField(name), kind)).alias(name)
        for name, kind in PAYLOAD_FIELDS
    ]
    keep = [c for c in passthrough if c in records.columns]
    raw = [F.col("value")] if keep_raw and "value" not in keep else []
    return flagged.select(*[F.col(c) for c in keep], *payload_cols, F.col("corrupt"), *raw)


def json_object(value: Column) -> Column:
    """The payload as a map of field to text, or NULL unless it is exactly one JSON object.

    Numbers, booleans and nested values arrive as their JSON text. A repeated
    field has several entries, of which the last one counts.
    """
    return F.when(is_one_json_value(value), F.from_json(value, "map<string,string>", JSON_OPTIONS))


def malformed_reason(value: Column, parsed: Column) -> Column:
    """Why a payload is quarantined, or NULL for a record that ``decode_events`` can read."""
    unread = parsed.isNull() | parsed.getField(CORRUPT_FIELD).isNotNull() | ~is_one_json_value(value)
    other = ~value.rlike(r"^\s*\{") & F.try_parse_json(value).isNotNull() & is_one_json_value(value)
    reason = (F.when(value.isNull() | (value == F.lit("null")), F.lit("null"))
              .when(value == F.lit(""), F.lit("empty"))
              .when(other, F.lit("not_object"))
              .when(unread, F.lit("bad_json"))
              .otherwise(F.lit("bad_rectime")))
    return F.when(corrupt_flag(value, parsed), reason)


def malformed_events(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded, with the raw text and a reason.

    Rows outside this output are exactly the ones ``decode_events`` keeps as
    readable; repeated records stay repeated.
    """
    parsed = with_parsed(records.select("topic", "partition", "offset", "batch_id", "value"),
                         parse_payload(F.col("value")), "_payload")
    with_reason = parsed.withColumn("reason", malformed_reason(F.col("value"), F.col("_payload")))
    return with_reason.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "batch_id", "value", "reason")
