"""Which stored devices will stay away over the coming days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import non_empty, utc_day

#: days that a device must stay away to count as lost
AWAY_DAYS = 7
#: days before a forecast whose activity it looks at
RECENT_DAYS = 14
FEATURES = ("days_away", "active_days", "last_week_days", "events", "plays", "stored_days", "stored_events", "vip")
#: strength of the penalty on large weights
PENALTY = 1e-3


def _days(column: str) -> Column:
    return F.unix_date(utc_day(column))


def churn_snapshots(events: DataFrame, stored_users: DataFrame, last_day: int) -> DataFrame:
    """Each stored device as it was at the start of three periods: ``train``, ``test`` and ``next``.

    ``next`` begins after ``last_day`` (days since 1970), the other two are the
    weeks before it, and ``churned`` says whether the device stayed away in them.
    ``events`` need their arrival time ``ts``, which dates them, as device clocks can
    be wrong. The log is read once: days are counted per device first, which
    also spreads a device id that many boxes share. The stored row of those
    without an id is left out.
    """
    starts = {"train": last_day + 1 - 2 * AWAY_DAYS, "test": last_day + 1 - AWAY_DAYS, "next": last_day + 1}
    daily = events.where(~F.col("corrupt") & non_empty(F.col("uuid"))).groupBy("uuid", _days("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("kafkaTopic") == "movie_play").alias("plays"))

    def at(period: str, start: int) -> Column:
        day = F.col("day")
        recent = day.between(start - RECENT_DAYS, start - 1)
        return F.struct(
            F.lit(period).alias("period"),
            (F.lit(start) - F.coalesce(F.max(F.when(recent, day)), F.lit(start - RECENT_DAYS - 1))).alias("days_away"),
            F.count_if(recent).alias("active_days"),
            F.count_if(day.between(start - 7, start - 1)).alias("last_week_days"),
            F.log1p(F.coalesce(F.sum(F.when(recent, F.col("events"))), F.lit(0))).alias("events"),
            F.log1p(F.coalesce(F.sum(F.when(recent, F.col("plays"))), F.lit(0))).alias("plays"),
            (F.count_if(day.between(start, start + AWAY_DAYS - 1)) == 0).cast("double").alias("churned"))

    stored = stored_users.where(F.col("uuid") != "null").select(
        "id", "uuid",
        F.when(F.col("activeDates") != "", F.size(F.split("activeDates", ","))).otherwise(0).alias("stored_days"),
        F.log1p(sum(F.coalesce(F.col(name), F.lit(0)) for name in ("click", "movieClick", "moviePlay"))).alias("stored_events"),
        F.coalesce(F.col("isVip"), F.lit(False)).cast("int").alias("vip"))
    # devices without any event get the same columns from no days at all
    seen = stored.select("uuid").distinct().join(daily, "uuid", "left").groupBy("uuid").agg(
        F.array(*[at(period, start) for period, start in starts.items()]).alias("at"))
    rows = stored.join(seen, "uuid").select("id", "uuid", "stored_days", "stored_events", "vip", F.inline("at"))
    return rows.withColumn("churned", F.when(F.col("period") != "next", F.col("churned")))


def churn_scores(snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``churn_probability``, by a logistic regression on the devices of ``train``.

    It is NULL if there are no devices.
    """
    train = snapshots.where("period = 'train'")
    if train.isEmpty():
        return snapshots.withColumn("churn_probability", F.lit(None).cast("double"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="churned", regParam=PENALTY, rawPredictionCol="_raw",
                               probabilityCol="_probability", predictionCol="_predicted").fit(vectors.transform(train))
    scored = model.transform(vectors.transform(snapshots))
    # a model of devices that all came back knows one outcome only
    churned = F.try_element_at(vector_to_array("_probability"), F.lit(2))
    return scored.withColumn("churn_probability", F.coalesce(churned, F.lit(0.0))).select(
        *snapshots.columns, "churn_probability")


def churn_prediction(snapshots: DataFrame) -> DataFrame:
    """How likely each stored device is to stay away over the 7 days after the log, with what tells it."""
    return churn_scores(snapshots).where("period = 'next'").select(
        "id", "uuid", "days_away", "active_days", "stored_days", "churn_probability")


def churn_model_quality(snapshots: DataFrame) -> DataFrame:
    """How good the forecast for the last week of the log was, which the model had not seen.

    One row: ``log_loss`` against ``constant_log_loss``, that of always naming the share of the week
    before, and ``auc``, how often a lost device is rated above one that came back.
    """
    scored = churn_scores(snapshots)
    usual = snapshots.where("period = 'train'").agg(F.avg("churned")).first()[0]
    # ranks are taken over distinct probabilities at a fine grain, of which there are 10,000 at most
    grain = scored.where("period = 'test'").groupBy(
        F.floor(F.col("churn_probability") * 9999).alias("grain")).agg(
        F.count(F.lit(1)).alias("devices"), F.sum("churned").alias("lost"),
        F.sum(_loss(F.col("churn_probability"))).alias("loss"), F.sum(_loss(F.lit(usual))).alias("constant"))
    below = Window.orderBy("grain").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.col("devices") - F.col("lost")
    won = F.col("lost") * (F.coalesce(F.sum(kept).over(below), F.lit(0.0)) + kept / 2)
    return grain.withColumn("won", won).agg(
        F.coalesce(F.sum("devices"), F.lit(0)).alias("devices"),
        (F.sum("lost") / F.sum("devices")).alias("churned_share"),
        (F.sum("loss") / F.sum("devices")).alias("log_loss"),
        (F.sum("constant") / F.sum("devices")).alias("constant_log_loss"),
        F.try_divide(F.sum("won"), F.sum("lost") * F.sum(kept)).alias("auc"))


def _loss(probability: Column) -> Column:
    bounded = F.greatest(F.least(probability, F.lit(1 - 1e-9)), F.lit(1e-9))
    return -F.when(F.col("churned") == 1, F.log(bounded)).otherwise(F.log1p(-bounded))
