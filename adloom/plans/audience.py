"""Jobs that compute campaign reach, delivery and audience metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.time import DAY
from adloom.operators import delivery, reach, sketches
from adloom.operators.star import StarSchema
from adloom.sources.catalog import Schema
from adloom.sources.loading import open_inputs


def campaign_daily_reach(
    spark: SparkSession, input_dir: str, *, window_days: int = 7
) -> DataFrame:
    """Compute each campaign's daily, new, rolling-window and cumulative distinct viewers."""
    return reach.compute_daily_reach(
        StarSchema.of(open_inputs(spark, input_dir)), window_days
    )


def campaign_frequency_response(
    spark: SparkSession,
    input_dir: str,
    *,
    within_days: float = 7,
    top_frequency: int = 10,
) -> DataFrame:
    """Compute each campaign's exposure frequency distribution and conversion rate by frequency."""
    inputs = open_inputs(spark, input_dir)
    return delivery.compute_frequency_response(
        StarSchema.of(inputs),
        inputs.table("conversions"),
        within_days * DAY,
        top_frequency,
    )


def campaign_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact audience overlap for each pair of campaigns."""
    return reach.compute_audience_overlap(StarSchema.of(open_inputs(spark, input_dir)))


def campaign_flight_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check campaign delivery against flight dates, including campaigns with no exposures."""
    return delivery.compute_flight_delivery(
        StarSchema.of(open_inputs(spark, input_dir))
    )


def campaign_top_content(
    spark: SparkSession, input_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each campaign's top content titles, ranked by exposure count."""
    return delivery.get_top_content(StarSchema.of(open_inputs(spark, input_dir)), top)


def audience_demographics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each campaign's audience by age band and gender, relative to all viewers."""
    return delivery.compute_demographics(StarSchema.of(open_inputs(spark, input_dir)))


def viewing_sessions(
    spark: SparkSession, input_dir: str, *, gap_minutes: float = 30
) -> DataFrame:
    """Sessionize each viewer's exposures and compute the ad load per session."""
    return delivery.sessionize_exposures(
        StarSchema.of(open_inputs(spark, input_dir)), timedelta(minutes=gap_minutes)
    )


def reach_greedy_plan(
    spark: SparkSession, input_dir: str, *, picks: int = 10
) -> DataFrame:
    """Greedily select the campaigns with the highest incremental reach."""
    return reach.build_greedy_reach_plan(
        StarSchema.of(open_inputs(spark, input_dir)), picks
    )


def approx_reach_rollup(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Save a sketch per campaign and day, and estimate reach rollups from the sketches alone."""
    daily_sketches = sketches.build_daily_sketches(
        StarSchema.of(open_inputs(spark, input_dir))
    )
    return sketches.compute_reach_rollup(
        Schema.open(spark, schema_name).save("reach_summaries", daily_sketches)
    )


def approx_audience_overlap(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Save per-campaign sketches without viewer IDs, and use them to estimate pairwise overlap."""
    audience_sketches = sketches.audience_summaries(
        StarSchema.of(open_inputs(spark, input_dir))
    )
    saved_sketches = Schema.open(spark, schema_name).save(
        "audience_summaries", audience_sketches
    )
    return sketches.estimate_overlap(saved_sketches)


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of conversion value by type and month."""
    return sketches.estimate_value_quantiles(
        open_inputs(spark, input_dir).table("conversions")
    )
