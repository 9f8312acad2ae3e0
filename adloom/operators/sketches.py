"""Approximate metrics from mergeable sketches, so frequent queries need not rescan exposures."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import month_start
from adloom.operators.star import StarSchema

# 2**14 registers: 8 kB per sketch, with a standard error of 0.8%.
_REACH_PRECISION = 14
# 2**15 hashes: 256 kB per sketch, with a standard error of 0.55% of the union.
_AUDIENCE_PRECISION = 15
_VALUE_PERCENTILES = (25, 50, 75, 99)


def viewer_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of ``viewer_id``."""
    return F.hll_sketch_agg(F.xxhash64("viewer_id"), _REACH_PRECISION)


def estimated_viewers(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct viewer count, independent of insertion and merge order."""
    # A self-union forces the estimate to use only the registers, not their update history.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_daily_sketches(star: StarSchema) -> DataFrame:
    """Build an exposure count and a HyperLogLog sketch of viewers per campaign and day."""
    day = F.col("exposure_timestamp").cast("date")
    return (
        star.facts()
        .filter(day.isNotNull())
        .groupBy("campaign_id", day.alias("exposure_date"))
        .agg(F.count("*").alias("exposures"), viewer_sketch().alias("viewers"))
    )


def compute_reach_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate reach over a cube of campaign and month; nulls mark subtotals and the total."""
    merge_aggs = (
        F.sum("exposures").alias("exposures"),
        F.hll_union_agg("viewers").alias("viewers"),
    )
    estimate = estimated_viewers("viewers").alias("approx_viewers")
    return (
        sketches.groupBy(
            "campaign_id", month_start("exposure_date").alias("exposure_month")
        )
        .agg(*merge_aggs)
        .cube("campaign_id", "exposure_month")
        .agg(*merge_aggs)
        .select("campaign_id", "exposure_month", "exposures", estimate)
    )


def audience_summaries(star: StarSchema) -> DataFrame:
    """Build a theta sketch of viewers per campaign. Sketches store hashes, not viewer ids."""
    sketch = F.theta_sketch_agg(F.xxhash64("viewer_id"), _AUDIENCE_PRECISION)
    return star.facts().groupBy("campaign_id").agg(sketch.alias("viewers"))


def estimate_overlap(sketches: DataFrame, block_size: int = 64) -> DataFrame:
    """Estimate the audience union and intersection of each campaign pair from theta sketches.

    Returns a row for every pair. Campaigns are hashed into blocks and joined by block pair, so a
    sketch is shuffled once per block rather than once per paired campaign.
    """
    parallelism = sketches.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(sketches.count() / block_size), math.isqrt(2 * parallelism)
    )
    block_id = F.pmod(F.hash("campaign_id"), F.lit(num_blocks))
    all_block_ids = F.explode(F.lit(list(range(num_blocks))))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = sketches.select(
            F.col("campaign_id").alias(f"campaign_{side}"),
            F.col("viewers").alias(side),
            block_id.alias(f"block_{side}"),
            all_block_ids.alias(f"block_{other_side}"),
        )
        return replicated.repartition(num_blocks**2, "block_a", "block_b").hint("merge")

    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _AUDIENCE_PRECISION))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .withColumn("approx_union", union_size)
        .withColumn("approx_common", F.least(intersection_size, "approx_union"))
        .select("campaign_a", "campaign_b", "approx_union", "approx_common")
        .withColumn(
            "approx_jaccard",
            F.zeroifnull(F.try_divide("approx_common", "approx_union")),
        )
    )


def estimate_value_quantiles(
    conversions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate conversion value percentiles by type and month, with rank error ``1 / accuracy``."""
    month = month_start("timestamp").alias("conversion_month")
    percentiles = F.percentile_approx(
        "value", [p / 100 for p in _VALUE_PERCENTILES], accuracy
    )
    return (
        conversions.select("conversion_id", "conversion_type", month, "value")
        .distinct()
        .groupBy("conversion_type", "conversion_month")
        .agg(
            F.count("*").alias("conversions"),
            F.count("value").alias("valued_conversions"),
            *(
                percentiles[i].alias(f"value_p{p}")
                for i, p in enumerate(_VALUE_PERCENTILES)
            ),
        )
    )
