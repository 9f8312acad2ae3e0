"""Shapley value attribution of the conversion rate to channels (ad format and duration)."""

from __future__ import annotations

from itertools import product
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.operators.star import StarSchema
from adloom.sources.columns import AD_DURATIONS, AD_FORMATS

CHANNELS = tuple(product(AD_FORMATS, AD_DURATIONS))


def compute_shapley_values(star: StarSchema, conversions: DataFrame) -> DataFrame:
    """Return the viewer count and Shapley value for each ad format and duration.

    A coalition's value is the conversion rate of viewers exposed only to channels in that
    coalition. Each viewer's channels are encoded as a bitmask, so aggregating by mask leaves
    at most 511 rows for the Shapley calculation.
    """
    channel_bit = F.coalesce(
        *(
            F.when(
                (F.col("ad_format") == ad_format) & (F.col("ad_duration") == duration),
                1 << i,
            )
            for i, (ad_format, duration) in enumerate(CHANNELS)
        )
    )
    exposures = star.placed().filter(channel_bit.isNotNull())
    viewer_masks = exposures.groupBy("viewer_id").agg(
        F.bit_or(channel_bit).alias("mask")
    )
    converters = conversions.select(
        "viewer_id", F.lit(True).alias("converted")
    ).distinct()
    mask = F.col("mask")
    coalition = F.col("coalition")
    coalition_values = (
        star.of_known_viewers(viewer_masks)
        .join(converters, "viewer_id", "left")
        .groupBy(mask)
        .agg(F.count("*").alias("viewers"), F.count("converted").alias("converters"))
        .withColumn(
            "coalition", F.explode(F.sequence(mask, F.lit(2 ** len(CHANNELS) - 1)))
        )
        .filter(coalition.bitwiseAND(mask) == mask)
        .groupBy(coalition)
        .agg(
            (F.sum("converters") / F.sum("viewers")).alias("worth"),
            F.sum(F.when(coalition == mask, F.col("viewers"))).alias("viewers"),
        )
    )
    channels = F.array(*map(_channel_summary, range(len(CHANNELS))))
    return coalition_values.agg(channels.alias("channels")).select(F.inline("channels"))


def _channel_summary(index: int) -> Column:
    """Aggregate a channel's viewer count and Shapley value. Coalition values are added if they
    include the channel and subtracted otherwise, each scaled by its Shapley weight."""
    n = len(CHANNELS)
    shapley_weights = F.lit(
        [1 / (n * comb(n - 1, subset_size)) for subset_size in range(n)]
    )
    is_member = F.bit_get("coalition", F.lit(index)) == 1
    size = F.bit_count("coalition")
    member_weight = F.get(shapley_weights, size - 1)
    nonmember_weight = F.get(shapley_weights, size)
    weight = F.when(is_member, member_weight).otherwise(-nonmember_weight)
    ad_format, duration = CHANNELS[index]
    return F.struct(
        F.lit(ad_format).alias("ad_format"),
        F.lit(duration).cast("bigint").alias("ad_duration"),
        F.zeroifnull(F.sum(F.when(is_member, F.col("viewers")))).alias("viewers"),
        F.zeroifnull(F.sum(weight * F.col("worth"))).alias("shapley_value"),
    )
