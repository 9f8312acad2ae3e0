"""Campaign delivery reports: flight timing, content, demographics, frequency and sessions.

All reports deduplicate exposures.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.time import (
    WEEK,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    floor_to_period,
)
from adloom.operators.joins import join_null_safe
from adloom.operators.ordered import CUMULATIVE_FRAME
from adloom.operators.star import StarSchema
from adloom.operators.touches import build_conversion_periods, is_followed_by_conversion
from adloom.session import broadcast_if_small

AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 80))
SESSION_GAP = timedelta(minutes=30)


def compute_flight_delivery(star: StarSchema) -> DataFrame:
    """Count each campaign's exposures before, during and after its flight dates."""
    exposure_ts = F.col("timestamp")
    start = F.col("start_date")
    end = F.col("end_date")
    status = (
        F.when(start.isNull() | end.isNull(), "undated")
        .when(end < start, "inverted")
        .otherwise("valid")
    )
    timing = (
        F.when(exposure_ts.isNull(), "untimed")
        .when(exposure_ts < start, "before_flight")
        .when(exposure_ts > end, "after_flight")
        .otherwise("in_flight")
    )
    phases = ["before_flight", "in_flight", "after_flight"]
    count_exprs = {"exposures": F.count("*")}
    count_exprs |= {name: F.count_if(timing == name) for name in ["untimed", *phases]}

    def count_exposures(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .join(broadcast_if_small(star.campaigns), "campaign_id")
            .groupBy("viewer_id", "campaign_id")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )

    exposures = star.placed().select(
        "exposure_id", "viewer_id", "campaign_id", "timestamp"
    )
    counts = (
        star.of_known_viewers(star.shards.summarise(exposures, count_exposures))
        .groupBy("campaign_id")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return star.campaigns.join(counts, "campaign_id", "left").select(
        "campaign_id",
        status.alias("flight_status"),
        *(F.zeroifnull(name).alias(name) for name in ["exposures", "untimed"]),
        *(F.when(status == "valid", F.zeroifnull(name)).alias(name) for name in phases),
    )


def get_top_content(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return each campaign's top content titles by exposure count, trimmed and lowercased."""
    titled_star = star.over(star.exposures.filter(F.trim("content") != ""))
    title_counts = (
        titled_star.per_viewer(
            "campaign_id", F.lower(F.trim("content")).alias("title"), once=True
        )
        .groupingSets(
            [["campaign_id", "title"], ["campaign_id"]], "campaign_id", "title"
        )
        .agg(F.sum("exposures").alias("exposures"), F.count("*").alias("viewers"))
    )
    # The campaign total has a null title and sorts first, so one ranking keeps both it and the
    # top titles. Spark applies the limit before and after the shuffle.
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("exposures"), "title"
    )
    return (
        title_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .select(
            "campaign_id",
            (F.col("place") - 1).alias("title_rank"),
            "title",
            "exposures",
            "viewers",
            (F.col("exposures") / F.max("exposures").over(rank_window)).alias(
                "exposure_share"
            ),
        )
        .filter(F.col("title_rank") > 0)
    )


def compute_demographics(star: StarSchema) -> DataFrame:
    """Return each campaign's audience by age band and gender, indexed against all viewers."""
    join_keys = ["age_band", "gender"]
    total_viewers = star.viewers.agg(F.count("*")).scalar()
    population = (
        star.viewers.groupBy(_age_band(), "gender")
        .count()
        .select(*join_keys, (F.col("count") / total_viewers).alias("mix"))
    )
    share = F.col("viewers") / F.sum("viewers").over(Window.partitionBy("campaign_id"))
    audience = (
        star.per_viewer("campaign_id", once=True, profile=("age", "gender"))
        .groupBy("campaign_id", _age_band(), "gender")
        .agg(F.count("*").alias("viewers"), F.sum("exposures").alias("exposures"))
        .withColumn("audience_share", share)
    )
    return (
        join_null_safe(audience, population, join_keys)
        .withColumn("affinity", F.col("audience_share") / F.col("mix"))
        .drop("mix")
    )


def compute_frequency_response(
    star: StarSchema,
    conversions: DataFrame,
    lookback: timedelta = WEEK,
    max_frequency: int = 10,
) -> DataFrame:
    """Return viewer counts and conversion rates by campaign and exposure frequency.

    Exposures and conversions are pre-aggregated per viewer and period of length ``lookback``, so
    the join is many-to-one regardless of how many events a viewer has.
    """
    event_micros = epoch_micros("timestamp").alias("at")
    period = floor_to_period("at", lookback)
    converted = F.bool_or(is_followed_by_conversion("first", "last", lookback))
    audience = (
        star.placed_once("campaign_id", event_micros)
        .groupBy("viewer_id", period.alias("period"), "campaign_id")
        .agg(
            F.count("*").alias("shown"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .join(
            build_conversion_periods(conversions, lookback),
            ["viewer_id", "period"],
            "left",
        )
        .groupBy("viewer_id", "campaign_id")
        .agg(F.sum("shown").alias("exposures"), converted.alias("converted"))
    )
    frequency = (
        F.least("exposures", F.lit(max_frequency)).cast("int").alias("frequency")
    )
    frequency_window = Window.partitionBy("campaign_id").orderBy(F.desc("frequency"))
    return (
        star.of_known_viewers(audience)
        .groupBy("campaign_id", frequency)
        .agg(
            F.count("*").alias("viewers"),
            F.sum("exposures").alias("exposures"),
            F.count_if("converted").alias("converters"),
        )
        .select(
            "campaign_id",
            "frequency",
            "viewers",
            "exposures",
            F.sum("viewers").over(frequency_window).alias("viewers_at_least"),
            "converters",
            (F.col("converters") / F.col("viewers")).alias("conversion_rate"),
        )
    )


def sessionize_exposures(star: StarSchema, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each viewer's exposures into sessions, split by inactivity longer than ``gap``.

    Exposures in a time bucket of length ``gap`` always share a session, so they are pre-aggregated.
    Each viewer's window partition is then bounded by the number of buckets, not of exposures.
    """

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("viewer_id", floor_to_period("at", gap).alias("slot"))
            .agg(
                F.min("at").alias("first"),
                F.max("at").alias("last"),
                F.count("*").alias("exposures"),
                F.collect_set("campaign_id").alias("campaigns"),
                F.sum(F.zeroifnull("ad_duration")).alias("ad_seconds"),
            )
        )

    event_micros = epoch_micros("timestamp").alias("at")
    exposures = star.placed().select(
        "exposure_id", "viewer_id", "campaign_id", "ad_duration", event_micros
    )
    buckets = star.shards.summarise(
        exposures.filter(F.col("at").isNotNull()), aggregate_by_bucket
    )
    viewer_window = Window.partitionBy("viewer_id").orderBy("first")
    is_first_campaign = F.col("position") == 0
    return (
        star.of_known_viewers(buckets)
        .withColumn(
            "opens", F.col("first") - F.lag("last").over(viewer_window) > to_micros(gap)
        )
        .withColumn(
            "session",
            F.count_if("opens").over(viewer_window.rowsBetween(*CUMULATIVE_FRAME)),
        )
        .select("*", F.posexplode("campaigns").alias("position", "campaign_id"))
        .groupBy("viewer_id", "session")
        .agg(
            from_epoch_micros(F.min("first")).alias("session_start"),
            from_epoch_micros(F.max("last")).alias("session_end"),
            F.sum(F.when(is_first_campaign, F.col("exposures"))).alias("exposures"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.sum(F.when(is_first_campaign, F.col("ad_seconds"))).alias("ad_seconds"),
        )
        .drop("session")
    )


def _age_band() -> Column:
    bands = (
        F.when(F.col("age").between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    )
    return F.coalesce(*bands, F.lit("unknown")).alias("age_band")
