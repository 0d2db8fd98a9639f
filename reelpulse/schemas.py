"""Field lists and table schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields decoded into typed columns, in output order, with their type.
PAYLOAD_FIELDS: tuple[tuple[str, str], ...] = (
    ("kafkaTopic", "string"),
    ("pkg", "string"),
    ("uuid", "string"),
    ("rectime", "bigint"),
    ("entry1", "string"),
    ("entry1Id", "string"),
    ("nameId", "string"),
    ("name", "string"),
    ("cid", "string"),
    ("topicId", "string"),
    ("channel", "string"),
    ("ip", "string"),
    ("bdModel", "string"),
    ("country", "string"),
    ("region", "string"),
    ("city", "string"),
    ("verCode", "string"),
    ("isVip", "boolean"),
    ("dpi", "bigint"),
    ("duration", "bigint"),
    ("playPerc", "bigint"),
    ("page", "string"),
    ("prevPage", "string"),
    ("session", "string"),
)
PAYLOAD_COLUMNS = tuple(name for name, _ in PAYLOAD_FIELDS)

# The event's declared types for every known payload field: the integer and
# boolean fields below, every other field a string.
DECLARED_BIGINT_FIELDS = (
    "anylstVer", "cpuCnt", "dpi", "duration", "largeMem", "limitMem", "osVersion",
    "playPerc", "pluginVercode", "rectime", "shop", "specId", "userStatus", "year",
)
DECLARED_BOOLEAN_FIELDS = ("isVip", "touch", "vip")

RECORD_COLUMNS = ("topic", "partition", "offset", "batch_id")

# Actions (payload kafkaTopic) that make up a device's activity record.
USER_ACTIONS = ("user", "user_dayly", "click", "movie_click", "movie_play")

HOME_CLICKS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("cid", T.StringType()),
    T.StructField("uv", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("addtime", T.LongType()),
    T.StructField("uptime", T.LongType()),
])

CONTENT_CLICKS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("cid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nameId", T.StringType()),
    T.StructField("uv", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("addtime", T.LongType()),
    T.StructField("uptime", T.LongType()),
])

USER_PROFILE_COLUMNS = ("pkg", "channel", "ip", "bdModel", "country", "province", "city", "verCode")

USER_RECORDS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pkg", T.StringType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("bdModel", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("verCode", T.StringType()),
    T.StructField("isVip", T.BooleanType()),
    T.StructField("firstTime", T.LongType()),
    T.StructField("lastTime", T.LongType()),
    T.StructField("activeDates", T.StringType()),
    T.StructField("click", T.LongType()),
    T.StructField("movieClick", T.LongType()),
    T.StructField("moviePlay", T.LongType()),
])

# Place of an event in the order of a device's events.
EVENT_PLACE = T.StructType([
    T.StructField("t", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
# Device records that can be combined in any order.
PLACED_RECORDS_SCHEMA = T.StructType([
    *USER_RECORDS_SCHEMA.fields,
    T.StructField("latestVip", T.BooleanType()),
    T.StructField("firstAt", EVENT_PLACE),
    T.StructField("lastAt", EVENT_PLACE),
])

OFFSETS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("fromOffset", T.LongType()),
    T.StructField("untilOffset", T.LongType()),
])

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CATALOGUE_ADDITIONS_SCHEMA = T.StructType([
    T.StructField("addition_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("uuid", T.StringType()),
])

# Stored layouts of the project's tables; reading with them skips schema
# inference (a footer-reading job per read).
TABLE_SCHEMAS = {
    "event_log": EVENT_LOG_SCHEMA,
    "video_feed": FEED_SCHEMA,
    "topic_feed": FEED_SCHEMA,
    "offset_ledger": OFFSETS_SCHEMA,
    "user_store": USER_RECORDS_SCHEMA,
    "home_store": HOME_CLICKS_SCHEMA,
    "content_store": CONTENT_CLICKS_SCHEMA,
    "catalogue_additions": CATALOGUE_ADDITIONS_SCHEMA,
}
