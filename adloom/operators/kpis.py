"""Campaign KPIs: viewers, exposures, budget and age.

Ages are weighted by exposure, so a viewer who saw three ads counts three times. All metrics come
from two plain aggregations, per viewer and then per age. The second produces a histogram that
gives exact percentiles, so no distinct-count state or sketch needs to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.histogram import Histogram
from adloom.operators.star import StarSchema
from adloom.session import broadcast_if_small

KPI_TABLE = "campaign_kpis"
TOTAL_COLUMNS = ("total_viewers", "total_exposures", "total_budget", "avg_age")

_AGE_BY_EXPOSURE = Histogram("age", "exposures")
_AGE_BY_VIEWER = Histogram("age", "viewers")
_ROLLUP_KEYS = ("advertiser", "campaign_id", "ad_id")


def with_budget(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add each campaign's budget as ``total_budget``."""
    budgets = campaigns.select("campaign_id", F.col("budget").alias("total_budget"))
    return df.join(budgets, "campaign_id")


def campaign_kpis(star: StarSchema) -> DataFrame:
    """Compute KPIs for each campaign that has fact rows, without deduplicating exposures."""
    age_counts = _build_age_histogram(star.per_viewer("campaign_id", profile=("age",)))
    return compute_kpis_from_histogram(
        with_budget(age_counts, star.campaigns), F.sum("viewers")
    )


def compute_kpis_from_facts(facts: DataFrame) -> DataFrame:
    """Compute the same KPIs as ``campaign_kpis`` from pre-joined fact rows."""
    budget = F.col("budget").alias("total_budget")
    audience = facts.groupBy("campaign_id", budget, "viewer_id", "age").agg(
        F.count("*").alias("exposures")
    )
    return compute_kpis_from_histogram(
        _build_age_histogram(audience, "total_budget"), F.sum("viewers")
    )


def compute_kpis_from_histogram(
    age_counts: DataFrame, total_viewers: Column
) -> DataFrame:
    """Compute KPIs from ``exposures`` and ``total_budget`` per campaign and age."""
    median = _AGE_BY_EXPOSURE.percentile(50)
    quartiles = F.array(
        _AGE_BY_EXPOSURE.percentile(25), _AGE_BY_EXPOSURE.percentile(75)
    )
    return (
        age_counts.withColumns(_AGE_BY_EXPOSURE.ranks(["campaign_id"]))
        .groupBy("campaign_id")
        .agg(
            total_viewers.alias("total_viewers"),
            F.sum("exposures").alias("total_exposures"),
            F.max("total_budget").alias("total_budget"),
            _AGE_BY_EXPOSURE.mean().alias("avg_age"),
            median.alias("median_age"),
            F.when(median.isNotNull(), quartiles).alias("age_quartiles"),
        )
    )


def compute_deduplicated_kpis(star: StarSchema) -> DataFrame:
    """Compute KPIs on deduplicated exposures, with ages weighted by exposure and by viewer."""
    age_counts = _build_age_histogram(
        star.per_viewer("campaign_id", once=True, profile=("age",))
    )
    return (
        with_budget(age_counts, star.campaigns)
        .withColumns(
            _AGE_BY_EXPOSURE.ranks(["campaign_id"])
            | _AGE_BY_VIEWER.ranks(["campaign_id"])
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("viewers").alias("total_viewers"),
            F.sum("exposures").alias("total_exposures"),
            F.max("total_budget").alias("total_budget"),
            _AGE_BY_EXPOSURE.mean().alias("avg_age"),
            _AGE_BY_EXPOSURE.percentile(25).alias("age_q25"),
            _AGE_BY_EXPOSURE.percentile(50).alias("median_age"),
            _AGE_BY_EXPOSURE.percentile(75).alias("age_q75"),
            _AGE_BY_VIEWER.mean().alias("viewer_avg_age"),
            _AGE_BY_VIEWER.percentile(50).alias("viewer_median_age"),
        )
    )


def compute_kpi_rollup(star: StarSchema) -> DataFrame:
    """Roll up KPIs by ad, campaign, advertiser and total, counting each viewer and budget once.

    Each viewer has at most one row per ad. Flagging their first row at each level turns the four
    distinct counts into sums, so the rollup itself runs over one row per ad.
    """
    campaigns = broadcast_if_small(
        star.campaigns.select("campaign_id", "advertiser", "budget")
    )
    audience = star.per_viewer("campaign_id", "ad_id", profile=("age",)).join(
        campaigns, "campaign_id"
    )
    viewer_window = Window.partitionBy("viewer_id").orderBy(*_ROLLUP_KEYS)
    is_first_row = F.row_number().over(viewer_window) == 1

    def is_first_in_group(key: str) -> Column:
        return is_first_row | ~F.lag(key).over(viewer_window).eqNullSafe(F.col(key))

    flags = {
        "campaign": is_first_in_group("campaign_id"),
        "advertiser": is_first_in_group("advertiser"),
        "total": is_first_row,
    }
    is_first_ad = (
        F.row_number().over(Window.partitionBy("campaign_id").orderBy("ad_id")) == 1
    )
    per_ad = (
        audience.withColumns({f"new_to_{level}": flag for level, flag in flags.items()})
        .groupBy(*_ROLLUP_KEYS, "budget")
        .agg(
            F.count("*").alias("ad_viewers"),
            *(
                F.count_if(f"new_to_{level}").alias(f"{level}_viewers")
                for level in flags
            ),
            F.sum("exposures").alias("total_exposures"),
            *age_sums("exposures"),
        )
        .withColumn("budget", F.when(is_first_ad, F.col("budget")))
    )
    level = (
        F.when(F.grouping("advertiser") == 1, "total")
        .when(F.grouping("campaign_id") == 1, "advertiser")
        .when(F.grouping("ad_id") == 1, "campaign")
        .otherwise("ad")
    )
    sums = [
        F.sum(name).alias(name) for name in per_ad.columns if name not in _ROLLUP_KEYS
    ]
    viewers = (
        F.when(F.col("rollup_level") == n, F.col(f"{n}_viewers"))
        for n in ("ad", *flags)
    )
    return (
        per_ad.rollup(*_ROLLUP_KEYS)
        .agg(level.alias("rollup_level"), *sums)
        .select(
            "rollup_level",
            *_ROLLUP_KEYS,
            F.coalesce(*viewers).alias("total_viewers"),
            "total_exposures",
            F.when(F.col("rollup_level") != "ad", F.col("budget")).alias(
                "total_budget"
            ),
            mean_age(),
        )
    )


def age_sums(weight_col: str) -> tuple[Column, Column]:
    """Return the additive aggregates that ``mean_age`` uses as numerator and denominator."""
    known_age_weight = F.when(F.col("age").isNotNull(), F.col(weight_col)).otherwise(0)
    weighted_age = F.coalesce(
        F.col("age").cast("double") * F.col(weight_col), F.lit(0.0)
    )
    return F.sum(weighted_age).alias("age_sum"), F.sum(known_age_weight).alias(
        "aged_exposures"
    )


def mean_age() -> Column:
    """Compute ``avg_age`` from the ``age_sums`` columns; null if all ages are null."""
    return F.try_divide("age_sum", "aged_exposures").alias("avg_age")


def _build_age_histogram(audience: DataFrame, *extra_keys: str) -> DataFrame:
    return audience.groupBy("campaign_id", *extra_keys, "age").agg(
        F.sum("exposures").alias("exposures"), F.count("viewer_id").alias("viewers")
    )
