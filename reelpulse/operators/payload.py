"""Payload profiling: field presence, nulls, unreadable values, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import KEY_SEPARATOR, composite_key, surrogate_id
from reelpulse.operators.decode import json_object, with_parsed
from reelpulse.schemas import DECLARED_BIGINT_FIELDS, DECLARED_BOOLEAN_FIELDS, PAYLOAD_COLUMNS

_INTEGER_TEXT = r"^-?[0-9]+\z"
_BOOLEAN_TEXTS = ("true", "false", "1", "0")


def _declared_type(field):
    return (F.when(field.isin(*DECLARED_BIGINT_FIELDS), F.lit("bigint"))
            .when(field.isin(*DECLARED_BOOLEAN_FIELDS), F.lit("boolean"))
            .otherwise(F.lit("string")))


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Per top-level payload field: presence, JSON nulls, empty strings, unreadable values.

    Objects are read as a map of field to JSON text (numbers and booleans as
    their text, nested values as JSON), exploded and aggregated; each task
    pre-aggregates its fields before the shuffle.
    """
    objects = with_parsed(records.select("value"), json_object(F.col("value")), "_object")
    entries, names = F.map_entries("_object"), F.map_keys("_object")
    # an object that repeats a name counts it once, with its last value
    last = F.filter(entries, lambda entry, at: ~F.array_contains(
        F.slice(names, at + 2, F.greatest(F.size(names) - at - 1, F.lit(0))), entry["key"]))
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
    fields = objects.select(F.inline(once).alias("field", "text"))
    typed = fields.withColumn("declared_type", _declared_type(F.col("field")))
    text, kind = F.col("text"), F.col("declared_type")
    unreadable = text.isNotNull() & (
        ((kind == "bigint") & (~text.rlike(_INTEGER_TEXT) | text.try_cast("bigint").isNull()))
        | ((kind == "boolean") & ~text.isin(*_BOOLEAN_TEXTS)))
    return typed.groupBy("field", "declared_type").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(text.isNull()).alias("json_null"),
        F.count_if(text == F.lit("")).alias("empty"),
        F.count_if(unreadable).alias("unreadable"),
    )


def schema_drift_report(records: DataFrame) -> DataFrame:
    """Payload fields the typed decode drops, with counts, first/last arrival and a topic."""
    keys = records.select(
        "ts", "topic", F.explode(F.array_distinct(F.map_keys(json_object(F.col("value"))))).alias("field"))
    dropped = keys.where(~F.col("field").isin(*PAYLOAD_COLUMNS))
    return dropped.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min("topic").alias("example_topic"),
    )


def _audit(df: DataFrame, table: str, key_cols: list[str]) -> DataFrame:
    expected = surrogate_id(composite_key(*key_cols)) if len(key_cols) > 1 else surrogate_id(
        F.coalesce(F.col(key_cols[0]), F.lit("null")))
    has_sep = F.lit(False)
    for c in key_cols:
        has_sep = has_sep | F.coalesce(F.col(c).contains(KEY_SEPARATOR), F.lit(False))
    checked = df.select(F.lit(table).alias("table_name"), "id", expected.alias("expected_id"),
                        has_sep.alias("_sep"))
    problem = (F.when(~F.col("id").eqNullSafe(F.col("expected_id")), F.lit("mismatch"))
               .when(F.col("_sep"), F.lit("separator_in_key")))
    return checked.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("_sep")


def surrogate_key_audit(home: DataFrame, content: DataFrame, users: DataFrame) -> DataFrame:
    """Stored rows whose id is not the hash of their key columns, or whose key holds the separator."""
    return (_audit(home, "home_store", ["date", "cid"])
            .unionByName(_audit(content, "content_store", ["date", "cid", "name", "nameId"]))
            .unionByName(_audit(users, "user_store", ["uuid"])))
