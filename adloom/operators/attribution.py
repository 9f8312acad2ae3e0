"""Rule-based attribution of conversions to campaigns, including conversion lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.functions.histogram import Histogram
from adloom.functions.time import DAY, to_micros, micros_to_seconds
from adloom.operators.touches import Touches
from adloom.session import broadcast_if_small
from adloom.sources.columns import ATTRIBUTION_MODELS, COLUMNS

WEIGHT_TOLERANCE = 1e-9
_CREDIT_COLUMNS = ("credited_conversions", "credited_value")


def compute_campaign_credit(
    touches: Touches, model: str, half_life: timedelta = DAY
) -> DataFrame:
    """Return credited conversions and value per campaign under the given attribution model.

    All four models allocate the same total: each conversion with a touch is counted once.
    """
    if model not in ATTRIBUTION_MODELS:
        raise ValueError(f"unknown model {model!r}; choose from {ATTRIBUTION_MODELS}")
    if model in ("linear", "time_decay"):
        credit = touches.shares(half_life if model == "time_decay" else None)
    else:
        selected_touches = touches.first() if model == "first_touch" else touches.last()
        credit = selected_touches.filter(F.col("campaign_id").isNotNull()).withColumns(
            {
                "credited_conversions": F.lit(1.0),
                "credited_value": F.zeroifnull("value"),
            }
        )
    return credit.groupBy("campaign_id").agg(
        *(F.sum(name).alias(name) for name in _CREDIT_COLUMNS)
    )


def build_attributions(touches: Touches, half_life: timedelta = DAY) -> DataFrame:
    """Build the attributions table for all four attribution models."""
    touch_number = F.col("touch_number")
    touch_count = F.col("touch_count")
    weights = {
        "last_touch": F.when(touch_number == touch_count, 1.0),
        "first_touch": F.when(touch_number == 1, 1.0),
        "linear": 1.0 / touch_count,
        "time_decay": F.col("weight"),
    }
    # Concatenate the composite key so the id is deterministic and, unlike a hash, cannot collide.
    # The length prefix keeps it unambiguous even if the two ids contain the separator.
    key_parts = (
        "attribution_model",
        F.length("conversion_id"),
        "conversion_id",
        "exposure_id",
    )
    return (
        touches.pairs(half_life)
        .withColumns(weights)
        .unpivot(
            ids=["conversion_id", "exposure_id"],
            values=list(weights),
            variableColumnName="attribution_model",
            valueColumnName="attribution_weight",
        )
        .filter(F.col("attribution_weight").isNotNull())
        .withColumn("attribution_id", F.concat_ws("-", F.lit("ATTR"), *key_parts))
        .select(*COLUMNS["attributions"])
    )


def require_whole_weights(attributions: DataFrame) -> None:
    """Raise ``DataCheckFailed`` unless the weights sum to 1 for every conversion and model."""
    # Floating-point error accumulates with each addition, so the tolerance grows with touch count.
    tolerance = WEIGHT_TOLERANCE + F.count("*") * 2.0**-50
    invalid_count = (
        attributions.groupBy("conversion_id", "attribution_model")
        .agg(F.sum("attribution_weight").alias("total"), tolerance.alias("tolerance"))
        .filter(F.abs(F.zeroifnull("total") - 1) > F.col("tolerance"))
        .count()
    )
    if invalid_count:
        raise DataCheckFailed(
            f"the weights of {invalid_count} conversions and models do not add up to 1"
        )


def compute_lookback_sensitivity(
    conversions: DataFrame,
    exposures: DataFrame,
    ads: DataFrame,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Return last-touch credit per lookback window; unattributed conversions have a null campaign.

    The last touch is the same for every window that contains it, so it is computed only once.
    """
    last_touches = Touches(conversions, exposures, ads, max(lookback_days) * DAY).last()
    in_lookback = F.col("micros_before") <= F.col("lookback_days") * to_micros(DAY)
    return (
        last_touches.withColumn(
            "lookback_days", F.explode(F.lit(sorted(set(lookback_days))))
        )
        .groupBy(
            "lookback_days",
            F.when(in_lookback, F.col("campaign_id")).alias("campaign_id"),
        )
        .agg(
            F.count("*").alias("conversions"),
            F.sum(F.zeroifnull("value")).alias("credited_value"),
        )
    )


def compute_conversion_lag(touches: Touches) -> DataFrame:
    """Return the mean and exact percentiles of the seconds from last touch to conversion.

    Lags are pre-aggregated into a histogram whose size per group is bounded by the lookback.
    """
    group_keys = ["campaign_id", "conversion_type"]
    lag_histogram = Histogram("lag", "count")
    return (
        touches.last()
        .filter(F.col("campaign_id").isNotNull())
        .groupBy(*group_keys, micros_to_seconds("micros_before").alias("lag"))
        .count()
        .withColumns(lag_histogram.ranks(group_keys))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("conversions"),
            lag_histogram.mean().alias("avg_lag_seconds"),
            lag_histogram.percentile(50).alias("median_lag_seconds"),
            lag_histogram.percentile(90).alias("p90_lag_seconds"),
        )
    )


def aggregate_conversion_paths(touches: Touches) -> DataFrame:
    """Aggregate conversions and their value by the sequence of ad formats that preceded them."""
    total_touches = F.sum(F.col("touch_count").cast("double") * F.col("conversions"))
    return (
        touches.format_paths()
        .groupBy("format_path")
        .agg(
            F.sum("conversions").alias("conversions"),
            F.sum("value").alias("total_value"),
            (total_touches / F.sum("conversions")).alias("avg_touches"),
        )
    )


def return_on_budget(
    credit: DataFrame, exposures: DataFrame, ads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute CPM, CPA and return on budget per campaign from ``compute_campaign_credit`` rows."""
    exposure_counts = (
        exposures.join(broadcast_if_small(ads), "ad_id")
        .groupBy("campaign_id")
        .agg(F.count_distinct("exposure_id").alias("exposures"))
    )
    budget = F.col("budget").cast("double")
    return (
        campaigns.join(exposure_counts, "campaign_id", "left")
        .join(credit, "campaign_id", "left")
        .select("campaign_id", "budget", "exposures", *_CREDIT_COLUMNS)
        .withColumns(
            {name: F.zeroifnull(name) for name in ("exposures", *_CREDIT_COLUMNS)}
        )
        .withColumns(
            {
                "cost_per_thousand": F.try_divide(budget * 1000, "exposures"),
                "cost_per_conversion": F.try_divide(budget, "credited_conversions"),
                "return_on_budget": F.try_divide("credited_value", budget),
            }
        )
    )
