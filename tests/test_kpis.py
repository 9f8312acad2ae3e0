"""Tests for campaign KPIs against hand-computed values and Spark's built-in aggregates."""

from pyspark.sql import functions as F

from adloom.operators import kpis
from adloom.operators.star import StarSchema
from adloom.sources.files import InputFolder
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.tables import make_small_star

EXPOSURES = [
    ("E1", "A1", "V20"),
    ("E1", "A1", "V20"),
    ("E2", "A1", "V20"),
    ("E3", "A1", "V40"),
    ("E4", "A1", "V60"),
    ("E5", "A1", "V0"),
    ("E6", "A2", "V0"),
    ("null viewer", "A1", None),
    ("unknown viewer", "A1", "v20"),
    ("ad without campaign", "A0", "V20"),
]


def test_ages_are_weighted_by_exposure_and_budgets_are_not_summed(spark):
    star = make_small_star(spark, EXPOSURES)
    expected = [
        ("C1", 4, 6, 1000, 32.0, 20, [20, 40]),
        ("C2", 1, 1, 2000, None, None, None),
    ]
    assert_rows_equal(kpis.campaign_kpis(star), expected)
    assert_rows_equal(kpis.compute_kpis_from_facts(star.facts()), expected)


def test_deduplicated_kpis_drop_duplicates_and_include_viewer_weighted_ages(spark):
    kpis_df = kpis.compute_deduplicated_kpis(make_small_star(spark, EXPOSURES)).filter(
        "campaign_id = 'C1'"
    )
    assert_rows_equal(kpis_df, [("C1", 4, 5, 1000, 35.0, 20, 20, 40, 40.0, 40)])


def test_rollup_counts_distinct_viewers_across_campaigns(spark):
    total_df = kpis.compute_kpi_rollup(make_small_star(spark, EXPOSURES)).filter(
        "rollup_level = 'total'"
    )
    assert_rows_equal(total_df, [("total", None, None, None, 4, 7, 3000, 32.0)])


def test_percentiles_match_percentile_approx(spark, small_dir):
    star = StarSchema.of(InputFolder(spark, small_dir))
    approx_percentiles = F.percentile_approx("age", [0.25, 0.75, 0.5])
    approx_df = star.facts().groupBy("campaign_id").agg(approx_percentiles)
    exact_percentiles = F.array_append("age_quartiles", F.col("median_age"))
    assert_rows_equal(
        kpis.campaign_kpis(star).select("campaign_id", exact_percentiles),
        collect_sorted_rows(approx_df),
    )
