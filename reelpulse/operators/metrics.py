"""Views and visitors per key: the daily count tables.

``amount`` counts rows and ``uv`` counts distinct devices, where a missing
device id is one visitor of its own (wrapping the id in a struct keeps NULL
as a value for ``count(DISTINCT ...)``). Spark plans the distinct count as a
partial aggregation on (key, device) followed by one on the key, so a hot key
is spread over its devices before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import composite_key, non_empty, path_segments, surrogate_id

APP_PACKAGE = "tv.app"
# The featured section of the home screen: the first navigation label.
FEATURED_SECTION = "精选"
# Categories the home-screen report tracks.
HOME_CATEGORIES = ("1", "2", "3", "4", "5", "8", "514", "525", "526", "529")


def views_and_visitors(df: DataFrame, keys: list[str], user: str = "uuid") -> DataFrame:
    """``amount`` (rows) and ``uv`` (distinct users, NULL counting once) per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("amount"),
        F.count_distinct(F.struct(F.col(user))).alias("uv"),
    )


def home_click_condition(package: str = APP_PACKAGE, section: str = FEATURED_SECTION,
                         categories=HOME_CATEGORIES):
    """Clicks of the app in the featured section (a two-level path) for tracked categories."""
    segments = path_segments(F.col("entry1"))
    return ((F.col("kafkaTopic") == F.lit("click"))
            & (F.col("pkg") == F.lit(package))
            & F.col("cid").isin(list(categories))
            & (F.size(segments) == F.lit(2))
            & (F.try_element_at(segments, F.lit(1)) == F.lit(section)))


def content_event_condition(package: str = APP_PACKAGE):
    """Events of the app that name a content id, whatever the action."""
    return (F.col("pkg") == F.lit(package)) & non_empty(F.col("nameId"))


def home_click_filter(events: DataFrame, package: str = APP_PACKAGE,
                      section: str = FEATURED_SECTION, categories=HOME_CATEGORIES) -> DataFrame:
    return events.where(home_click_condition(package, section, categories))


def content_event_filter(events: DataFrame, package: str = APP_PACKAGE) -> DataFrame:
    return events.where(content_event_condition(package))


def home_clicks(events: DataFrame, package: str = APP_PACKAGE, section: str = FEATURED_SECTION,
                categories=HOME_CATEGORIES, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily featured-section clicks per category: id, date, cid, uv, amount.

    ``extra_keys`` (such as ``batch_id``) split the counts further, which the
    streaming merge uses to keep per-batch visitor counts.
    """
    kept = home_click_filter(events, package, section, categories)
    counted = views_and_visitors(kept, [*extra_keys, "date", "cid"])
    return counted.select(
        *extra_keys,
        surrogate_id(composite_key("date", "cid")).alias("id"),
        "date", "cid", "uv", "amount",
    )


def content_clicks(events: DataFrame, package: str = APP_PACKAGE,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily events and visitors per (date, cid, name, nameId) of the app.

    A missing category or title becomes the text ``null`` before grouping, so
    a retitled video starts a new row and ids stay unique.
    """
    kept = content_event_filter(events, package).select(
        *extra_keys, "date", "uuid", "nameId",
        F.coalesce(F.col("cid"), F.lit("null")).alias("cid"),
        F.coalesce(F.col("name"), F.lit("null")).alias("name"),
    )
    counted = views_and_visitors(kept, [*extra_keys, "date", "cid", "name", "nameId"])
    return counted.select(
        *extra_keys,
        surrogate_id(composite_key("date", "cid", "name", "nameId")).alias("id"),
        "date", "cid", "name", "nameId", "uv", "amount",
    )
