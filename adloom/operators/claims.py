"""Join and audit claims: unvalidated third-party attributions of conversions to exposures.

Conversions and exposures are projected and deduplicated before joining, so each join matches at
most one row per claim. Exposures that no claim references are filtered out first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import WEEK
from adloom.operators.attribution import WEIGHT_TOLERANCE
from adloom.operators.joins import join_null_safe, join_salted
from adloom.session import broadcast_if_small


def join_claim_references(
    attributions: DataFrame,
    conversions: DataFrame,
    exposures: DataFrame,
    ads: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Inner-join claims to their conversion, exposure, ad and campaign, with no other checks."""
    value = F.col("value").alias("conversion_value")
    unique_conversions = conversions.select(
        "conversion_id", "conversion_type", value
    ).distinct()
    unique_exposures = (
        _prefilter_claimed_exposures(exposures, attributions)
        .select("exposure_id", "ad_id")
        .distinct()
    )
    return (
        attributions.join(unique_exposures, "exposure_id")
        .join(unique_conversions, "conversion_id")
        .join(broadcast_if_small(ads), "ad_id")
        .join(broadcast_if_small(campaigns), "campaign_id")
        .select(
            "attribution_id",
            "conversion_id",
            "exposure_id",
            "ad_id",
            "campaign_id",
            "advertiser",
            "conversion_type",
            "attribution_model",
            "attribution_weight",
            "conversion_value",
            (F.col("conversion_value") * F.col("attribution_weight")).alias(
                "attributed_value"
            ),
        )
    )


def aggregate_claimed_value(joined_claims: DataFrame) -> DataFrame:
    """Aggregate attributed value per campaign and model, using the stored weights."""
    return joined_claims.groupBy("campaign_id", "attribution_model").agg(
        F.count("*").alias("attributions"),
        F.count_distinct("conversion_id").alias("conversions"),
        F.sum(F.zeroifnull("attributed_value")).alias("attributed_value"),
    )


def audit_claims(
    attributions: DataFrame,
    conversions: DataFrame,
    exposures: DataFrame,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Return each claim's first failed check, if any, and whether its weights are valid."""

    def build_lookup(df: DataFrame, key: str, struct_col: str) -> DataFrame:
        deduplicated = df.select(key, "viewer_id", "timestamp").distinct()
        return deduplicated.select(
            key, F.struct("viewer_id", "timestamp").alias(struct_col)
        )

    exposures = _prefilter_claimed_exposures(exposures, attributions)
    keys = ["conversion_id", "attribution_model"]
    weight = F.col("attribution_weight")
    weight_sums = attributions.groupBy(*keys).agg(
        F.sum(F.zeroifnull(weight)).alias("weight_sum")
    )
    same_viewer = F.col("conversion.viewer_id") == F.col("exposure.viewer_id")
    conversion_ts = F.col("conversion.timestamp")
    exposure_ts = F.col("exposure.timestamp")
    verdict = (
        F.when(F.col("conversion").isNull(), "no_conversion")
        .when(F.col("exposure").isNull(), "no_exposure")
        .when(~same_viewer.eqNullSafe(True), "other_viewer")
        .when(conversion_ts.isNull() | exposure_ts.isNull(), "no_time")
        .when(exposure_ts > conversion_ts, "after_conversion")
        .when(conversion_ts - exposure_ts > F.lit(lookback), "outside_lookback")
        .otherwise("plausible")
    )
    is_valid_weight = weight.between(0, 1) & (
        F.abs(F.col("weight_sum") - 1) <= WEIGHT_TOLERANCE
    )
    return (
        join_null_safe(attributions, weight_sums, keys)
        .join(
            build_lookup(conversions, "conversion_id", "conversion"),
            "conversion_id",
            "left",
        )
        .join(build_lookup(exposures, "exposure_id", "exposure"), "exposure_id", "left")
        .select(
            "attribution_id",
            verdict.alias("verdict"),
            "weight_sum",
            is_valid_weight.eqNullSafe(True).alias("weight_ok"),
        )
    )


def _prefilter_claimed_exposures(
    exposures: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Semi-join exposures to claims on the hashed id. Hash collisions may keep extra rows.

    Hashes are smaller than ids, so more of them fit in a broadcast. If they are shuffled instead,
    the output is not partitioned by id, which would stop Spark from splitting a later skewed join.
    """
    id_hash = F.xxhash64("exposure_id").alias("id_hash")
    claimed_hashes = attributions.select(id_hash).distinct()
    return join_salted(
        exposures.select("*", id_hash), claimed_hashes, ["id_hash"], "left_semi"
    )
