"""Conversion propensity scoring with point-in-time features.

The model is trained on features as of one horizon before the cutoff, labelled by whether the
viewer converted between then and the cutoff. It then scores features as of the cutoff. Only
events available at the cutoff are used, to avoid data leakage.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import DAY, instant
from adloom.operators.joins import union_by_name
from adloom.session import checkpoint
from adloom.sources.columns import AGE_RANGE

HORIZON = 30 * DAY

# Trailing windows for the exposure and conversion count features, ending at prediction time.
_LOOKBACK_WINDOWS = (7 * DAY, 30 * DAY, 180 * DAY)


def predict_conversion_scores(
    viewers: DataFrame,
    exposures: DataFrame,
    conversions: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Score each viewer's probability of converting within ``horizon`` after ``cutoff``."""
    training_cutoff = cutoff - horizon
    events = union_by_name(
        df.filter(_is_known_at(cutoff))
        .select(key, "viewer_id", "timestamp", "received_at")
        .distinct()
        .withColumn("is_conversion", F.lit(key == "conversion_id"))
        for df, key in ((exposures, "exposure_id"), (conversions, "conversion_id"))
    )
    converted = F.col("is_conversion") & (
        F.col("timestamp") >= instant(training_cutoff)
    )
    activity = events.groupBy("viewer_id").agg(
        _activity_features(training_cutoff).alias("then"),
        _activity_features(cutoff).alias("now"),
        F.max(converted.cast("int")).alias("label"),
    )
    features = checkpoint(
        viewers.join(activity, "viewer_id", "left").select(
            "viewer_id",
            _assemble_features("then"),
            _assemble_features("now"),
            F.zeroifnull("label").alias("label"),
        )
    )
    base_rate = features.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return features.select("viewer_id", F.lit(base_rate).alias("score"))
    estimator = LogisticRegression(regParam=0.001, tol=1e-9)
    model = estimator.fit(features.withColumn("features", array_to_vector("then")))
    scored = model.transform(features.withColumn("features", array_to_vector("now")))
    return scored.select(
        "viewer_id", F.round(vector_to_array("probability")[1], 6).alias("score")
    )


def with_outcomes(
    scores: DataFrame,
    conversions: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Add ``converted``: whether the viewer converted within ``horizon`` after ``cutoff``."""
    event_ts = F.col("timestamp")
    converters = (
        conversions.filter(
            (event_ts >= instant(cutoff)) & (event_ts < instant(cutoff + horizon))
        )
        .select("viewer_id", F.lit(True).alias("converted"))
        .distinct()
    )
    return scores.join(converters, "viewer_id", "left").fillna({"converted": False})


def _is_known_at(as_of: datetime) -> Column:
    return (F.col("timestamp") < instant(as_of)) & (
        F.col("received_at") < instant(as_of)
    )


def _activity_features(as_of: datetime) -> Column:
    windows = [
        _is_known_at(as_of) & (F.col("timestamp") >= instant(as_of - lookback))
        for lookback in _LOOKBACK_WINDOWS
    ]
    event_types = (~F.col("is_conversion"), F.col("is_conversion"))
    return F.array(
        *(
            F.log1p(F.count_if(is_type & in_window))
            for is_type in event_types
            for in_window in windows
        )
    )


def _assemble_features(activity_col: str) -> Column:
    is_valid_age = F.col("age").between(*AGE_RANGE)
    centred_age = F.when(is_valid_age, F.col("age") - sum(AGE_RANGE) / 2).otherwise(0.0)
    zero_activity = F.array_repeat(F.lit(0.0), 2 * len(_LOOKBACK_WINDOWS))
    age_features = F.array(centred_age, F.when(is_valid_age, 0.0).otherwise(1.0))
    return F.concat(F.coalesce(activity_col, zero_activity), age_features).alias(
        activity_col
    )
