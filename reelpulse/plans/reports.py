"""Analytic reports over the archive, the catalogues and the stored tables.

Every function takes ``(spark, root)`` plus optional parameters with the
documented defaults, reads the tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse import sources
from reelpulse.functions import register_sql_functions
from reelpulse.functions.scalars import utc_day
from reelpulse.operators import (archive, audience, churn, coview, devices, engagement, lifecycle, payload, segments, titles,
                                 users, viewing)
from reelpulse.operators.enrich import stamp_event_date
from reelpulse.operators.metrics import content_clicks
from reelpulse.operators.users import user_records
from reelpulse.plans.inputs import ARCHIVE_CLOCK_MS, decoded_events, enriched_events, videos


# Archive and payload quality ------------------------------------------------

def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per UTC hour and queue topic, with distinct and corrupt records."""
    return archive.hourly_traffic(decoded_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Lateness bands of client time against arrival time per arrival day and action."""
    return archive.late_event_report(decoded_events(spark, root))


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Offset span, missing offsets and repeated records per queue partition."""
    return archive.offset_gap_check(sources.event_log(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Records archived twice and payloads re-sent, per topic and day."""
    return archive.duplicate_delivery_report(sources.event_log(spark, root))


def dedup_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The archive with one row per queue position."""
    return archive.dedup_event_log(sources.event_log(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: end of the archive, saved position and pending records."""
    return archive.consumer_lag(sources.event_log(spark, root), sources.offset_ledger(spark, root))


def resume_from_offsets(spark: SparkSession, root: str, topics=()) -> DataFrame:
    """Archived records still to process when restarting from the saved ledger."""
    return archive.resume_from_offsets(sources.event_log(spark, root), sources.offset_ledger(spark, root),
                                       topics)


def sampled_events(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of the archive for quick audits."""
    return archive.sampled_events(sources.event_log(spark, root), fraction, seed)


def traffic_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose arrivals per topic depart sharply from the same hour's recent norm."""
    return archive.traffic_anomalies(sources.event_log(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Presence, nulls, empties and unreadable values of every payload field."""
    return payload.payload_field_profile(sources.event_log(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields the typed decode drops, with counts and first/last arrival."""
    return payload.schema_drift_report(sources.event_log(spark, root))


def surrogate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose id is not the hash of their key columns."""
    return payload.surrogate_key_audit(sources.home_store(spark, root), sources.content_store(spark, root),
                                       sources.user_store(spark, root))


# Devices ---------------------------------------------------------------------

def device_model_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events, devices and share of devices per hardware model."""
    return devices.device_model_mix(decoded_events(spark, root))


def geo_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and devices per reported country, region and city."""
    return devices.geo_activity(decoded_events(spark, root))


def ip_device_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses shared by several devices."""
    return devices.ip_device_fanout(decoded_events(spark, root))


def shared_device_ids(spark: SparkSession, root: str) -> DataFrame:
    """Device ids seen from many addresses, models or channels on one day."""
    return devices.shared_device_ids(decoded_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per client-reported session."""
    return devices.session_summary(decoded_events(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between pages and their share of the previous page's moves."""
    return devices.page_transitions(decoded_events(spark, root))


def user_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of address, version code and VIP flag per device over time."""
    return devices.user_profile_changes(decoded_events(spark, root))


# Daily engagement ------------------------------------------------------------

def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Active devices, events and VIP devices per day and package."""
    return engagement.daily_active_devices(enriched_events(spark, root))


def vip_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of active devices with VIP status per day and package."""
    return engagement.vip_share_daily(enriched_events(spark, root))


def channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Devices, events and plays per distribution channel and day."""
    return engagement.channel_activity(enriched_events(spark, root))


def version_adoption_daily(spark: SparkSession, root: str) -> DataFrame:
    """Devices per app version code and day, with their share."""
    return engagement.version_adoption_daily(enriched_events(spark, root))


def section_click_share(spark: SparkSession, root: str) -> DataFrame:
    """Home-screen clicks per day by section and path depth."""
    return engagement.section_click_share(enriched_events(spark, root))


def play_attribution(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Plays per day and the home-screen section that the viewer had last clicked."""
    return audience.play_attribution(stamp_event_date(decoded_events(spark, root), now))


def _arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """One row with the UTC days of the ``first`` and ``last`` arrival in the archive."""
    return sources.event_log(spark, root).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(
        utc_day("first").alias("first"), utc_day("last").alias("last"))


def rolling_active_devices(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Devices active per day, per 7 and per 30 days, and how often monthly users return."""
    events = stamp_event_date(decoded_events(spark, root), now)
    return audience.rolling_active_devices(events, _arrival_days(spark, root))


def continue_watching(spark: SparkSession, root: str) -> DataFrame:
    """Videos that devices began and did not finish, to resume them."""
    return viewing.continue_watching(enriched_events(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Most videos playing at the same moment of each day, to size delivery."""
    return viewing.peak_concurrent_plays(decoded_events(spark, root), _arrival_days(spark, root))


def video_lifetime_views(spark: SparkSession, root: str) -> DataFrame:
    """All views of each video, stored and new."""
    columns = ("nameId", "date", "name", "amount")
    counts = sources.content_store(spark, root).select(*columns).unionByName(
        content_clicks(enriched_events(spark, root)).select(*columns))
    return viewing.video_lifetime_views(counts, videos(spark, root))


def catalogue_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lookups of videos that were not in the catalogue yet, per day and video."""
    return viewing.catalogue_lag(enriched_events(spark, root), sources.read_table(spark, root, "catalogue_additions"))


def device_attributes(spark: SparkSession, root: str, now: int = ARCHIVE_CLOCK_MS) -> DataFrame:
    """Hardware and software attributes of each device in the archive."""
    return users.device_attributes(decoded_events(spark, root, keep_raw=True), now=now)


def click_to_play_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Devices that clicked, opened a detail page and played, per day."""
    return engagement.click_to_play_funnel(enriched_events(spark, root))


def category_daily_actions(spark: SparkSession, root: str) -> DataFrame:
    """Events and devices per day, category and action of the app."""
    return engagement.category_daily_actions(enriched_events(spark, root))


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits and misses of the catalogue lookups."""
    return engagement.enrichment_coverage(enriched_events(spark, root))


def late_day_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Late events per closed day and arrival day that would change stored counts."""
    return engagement.late_day_corrections(enriched_events(spark, root))


# Titles and collections --------------------------------------------------------

def catalog_unwatched_videos(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue videos that nobody clicked or played."""
    return titles.catalog_unwatched_videos(enriched_events(spark, root), videos(spark, root))


def views_by_video_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Plays and devices by genre, area and decade of the catalogued videos played."""
    return titles.views_by_video_attributes(enriched_events(spark, root))


def actor_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Plays, devices and videos per actor."""
    return titles.actor_popularity(enriched_events(spark, root))


def topic_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events, plays and devices per day and catalogued collection."""
    return titles.topic_engagement_daily(enriched_events(spark, root))


def top_titles_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played videos of the app per day."""
    return titles.top_titles_daily(enriched_events(spark, root), videos(spark, root))


def play_conversion_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Detail clicks, plays and click-to-play conversion per video."""
    return titles.play_conversion_by_title(enriched_events(spark, root))


def watch_time_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Watch time and completion per video and day."""
    return titles.watch_time_by_title(enriched_events(spark, root))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per day and category."""
    return titles.approx_daily_visitors(enriched_events(spark, root))


def approx_watch_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of play duration per category."""
    return titles.approx_watch_time_quantiles(enriched_events(spark, root))


def heavy_hitter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Videos holding at least 1% of all plays."""
    return titles.heavy_hitter_titles(enriched_events(spark, root))


# Device lifecycle --------------------------------------------------------------

def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per day split into known, new and returning."""
    return lifecycle.new_vs_returning_daily(enriched_events(spark, root), sources.user_store(spark, root))


def dormant_users(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Stored devices absent from the log and how long they have been away."""
    return lifecycle.dormant_users(decoded_events(spark, root), sources.user_store(spark, root), as_of)


def user_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive active days per device, stored days included."""
    return lifecycle.user_activity_streaks(enriched_events(spark, root), sources.user_store(spark, root))


def retention_cohorts(spark: SparkSession, root: str, first_date: str | None = None,
                      last_date: str | None = None) -> DataFrame:
    """Daily first-seen cohorts and their activity 0-29 days later.

    The day range defaults to the first and last UTC arrival day of the log.
    """
    if first_date is None or last_date is None:
        first, last = lifecycle.arrival_day_bounds(sources.event_log(spark, root))
        first_date, last_date = first_date or first, last_date or last
    return lifecycle.retention_cohorts(enriched_events(spark, root), first_date, last_date)


def _batch_user_records(spark: SparkSession, root: str) -> DataFrame:
    return user_records(enriched_events(spark, root), now=ARCHIVE_CLOCK_MS)


def active_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Stored user rows of the devices active in the log."""
    return lifecycle.active_user_profiles(_batch_user_records(spark, root), sources.user_store(spark, root))


def distinct_concat_sql(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly seen active days merged by the SQL function ``distinct_concat``."""
    register_sql_functions(spark)
    suffix = _uuid.uuid4().hex[:12]
    stored_view, seen_view = f"stored_users_{suffix}", f"seen_days_{suffix}"
    sources.user_store(spark, root).createOrReplaceTempView(stored_view)
    _batch_user_records(spark, root).select("uuid", "activeDates").createOrReplaceTempView(seen_view)
    return spark.sql(
        f"SELECT s.id, s.activeDates AS stored, n.activeDates AS incoming, "
        f"distinct_concat(s.activeDates, concat(',', n.activeDates)) AS merged "
        f"FROM {stored_view} s JOIN {seen_view} n ON s.uuid = n.uuid")


def stored_counts_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-title daily counts that differ from a recomputation from the log."""
    recomputed = content_clicks(enriched_events(spark, root))
    return lifecycle.stored_counts_reconcile(sources.content_store(spark, root), recomputed)



def video_rank(spark: SparkSession, root: str) -> DataFrame:
    """Videos ranked by the stationary score of the play-to-play graph (PageRank)."""
    from reelpulse.operators.graph import pagerank, play_transitions
    from reelpulse.plans.jobs import ensure_shared_checkpoint

    ensure_shared_checkpoint(spark)
    return pagerank(play_transitions(enriched_events(spark, root)))


def video_coview_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of videos that the same devices played, to find related content."""
    from reelpulse.plans.jobs import ensure_shared_checkpoint

    ensure_shared_checkpoint(spark)
    return coview.video_coview_components(decoded_events(spark, root))


# Models of devices -------------------------------------------------------------

def _churn_snapshots(spark: SparkSession, root: str) -> DataFrame:
    from reelpulse.plans.jobs import ensure_shared_checkpoint

    ensure_shared_checkpoint(spark)
    last = _arrival_days(spark, root).select(F.unix_date("last")).first()[0]
    return churn.churn_snapshots(decoded_events(spark, root), sources.user_store(spark, root), last or 0).checkpoint()


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """How likely each stored device is to stay away over the 7 days after the log."""
    return churn.churn_prediction(_churn_snapshots(spark, root))


def churn_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the churn model forecast the last week of the log, against a constant guess."""
    return churn.churn_model_quality(_churn_snapshots(spark, root))


def device_segments(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped by action mix, watch time and active days."""
    from reelpulse.plans.jobs import ensure_shared_checkpoint

    ensure_shared_checkpoint(spark)
    return segments.device_segments(segments.device_behaviour(decoded_events(spark, root)))
