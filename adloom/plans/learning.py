"""Modeling jobs: data-driven attribution, propensity scoring, segmentation and age imputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.time import DAY
from adloom.models import ages, format_effects, markov, propensity, segments, shapley
from adloom.operators.star import StarSchema
from adloom.sources.loading import open_inputs


def attribution_shapley(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute the conversion rate to the nine ad types using Shapley values."""
    inputs = open_inputs(spark, input_dir)
    return shapley.compute_shapley_values(
        StarSchema.of(inputs), inputs.table("conversions")
    )


def attribution_markov(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute conversions to campaigns using Markov chain removal effects."""
    inputs = open_inputs(spark, input_dir)
    return markov.compute_removal_effects(
        StarSchema.of(inputs), inputs.table("conversions")
    )


def attribution_learned_effects(
    spark: SparkSession, input_dir: str, *, penalty: float = 0.0005
) -> DataFrame:
    """Estimate the effect of each ad format on the odds of conversion."""
    inputs = open_inputs(spark, input_dir)
    training_df = format_effects.build_daily_examples(
        StarSchema.of(inputs), inputs.table("conversions")
    )
    return format_effects.fit_format_effects(training_df, penalty)


def conversion_propensity(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff: datetime = datetime(2024, 7, 1),
    horizon_days: float = 30,
) -> DataFrame:
    """Score each viewer's propensity to convert after ``cutoff`` and add the observed outcome."""
    inputs = open_inputs(spark, input_dir)
    horizon = horizon_days * DAY
    viewers, exposures, conversions = map(
        inputs.table, ("viewers", "exposures", "conversions")
    )
    scores = propensity.predict_conversion_scores(
        viewers, exposures, conversions, cutoff, horizon
    )
    return propensity.with_outcomes(scores, conversions, cutoff, horizon)


def viewer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster viewers into four segments by the device mix of their exposures."""
    inputs = open_inputs(spark, input_dir)
    device_mix = segments.compute_device_mix(
        inputs.table("viewers"), inputs.table("exposures")
    )
    return segments.with_segments(device_mix)


def viewer_age_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing and invalid ages from viewing behavior."""
    inputs = open_inputs(spark, input_dir)
    return ages.estimate_ages(*map(inputs.table, ("viewers", "exposures", "ads")))
