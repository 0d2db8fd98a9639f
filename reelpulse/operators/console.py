"""The enriched event as JSON text, as the console task prints it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload field written back by the enrichment -> enriched column holding it.
WRITTEN_BACK = (
    ("cid", "cid"), ("specId", "specId"), ("name", "name"), ("actor", "actor"), ("area", "area"),
    ("cat", "cat"), ("director", "director"), ("year", "year"), ("mark", "mark"), ("nameId", "nameId"),
    ("topicCid", "topicCid"), ("topic", "topicTitle"), ("topicType", "topicType"), ("date", "date"),
)
_VIDEO_FIELDS = ("cid", "specId", "name", "actor", "area", "cat", "director", "year", "mark", "nameId")
_TOPIC_FIELDS = ("topicCid", "specId", "topic", "topicType")


def console_json(enriched: DataFrame) -> Column:
    """The raw payload (``value``) with the fields the enrichment set written back.

    The payload is read as a map of field to VARIANT, so unknown fields keep
    their JSON types; a field the enrichment set replaces the payload's, and
    one set to NULL is left out. Fields are written back only when the
    enrichment actually set them (a catalogue hit, or the event day).
    """
    payload = F.from_json(F.col("value"), "map<string,variant>")
    overwritten, entries = [], []
    for field, column in WRITTEN_BACK:
        applies = _applies(field)
        overwritten.append(F.when(applies, F.lit(field)))
        value = F.col(column)
        entries.append(F.when(applies & value.isNotNull(),
                              F.struct(F.lit(field).alias("key"), value.cast("variant").alias("value"))))
    parts = F.struct(F.map_entries(payload).alias("read"), F.array_compact(F.array(*overwritten)).alias("replaced"),
                     F.array_compact(F.array(*entries)).alias("added"))
    # as an element of an array the parts are computed once, and not again for every field of the payload
    return F.when(F.col("corrupt"), F.lit("{}")).otherwise(F.transform(F.array(parts), _merged)[0])


def _merged(parts: Column) -> Column:
    """The fields read from the payload without the replaced ones, and the added fields, as JSON."""
    kept = F.filter(parts["read"], lambda entry: ~F.array_contains(parts["replaced"], entry["key"]))
    # of a repeated name the last entry counts, as map_concat takes each name once
    names = kept["key"]
    last = F.filter(kept, lambda entry, at: ~F.array_contains(
        F.slice(names, at + 2, F.greatest(F.size(names) - at - 1, F.lit(0))), entry["key"]))
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), kept).otherwise(last)
    return F.to_json(F.map_concat(F.map_from_entries(once), F.map_from_entries(parts["added"])))


def _applies(field: str) -> Column:
    """Whether the enrichment set ``field`` on this row."""
    if field in _VIDEO_FIELDS and field in _TOPIC_FIELDS:
        return F.col("videoHit") | F.col("topicHit")
    if field in _VIDEO_FIELDS:
        return F.col("videoHit")
    if field in _TOPIC_FIELDS:
        return F.col("topicHit")
    return F.lit(True)
