"""Tests that sketch estimates match exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from adloom.operators import sketches
from adloom.operators.joins import union_by_name
from adloom.operators.star import StarSchema
from adloom.plans import audience, audience_sql
from tests.compare import run_duckdb_query, collect_sorted_rows
from tests.tables import make_small_star


@pytest.fixture(params=["small", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def join_estimates_to_exact(estimates, folder, exact_sql):
    """Join estimated and exact rows on their first two columns and return the non-key values as pairs."""
    tables = (estimates, run_duckdb_query(folder, exact_sql))
    approx, exact = (
        {row[:2]: row[2:] for row in collect_sorted_rows(table)} for table in tables
    )
    assert approx.keys() == exact.keys()
    return [(approx[key], exact[key]) for key in exact]


def test_approx_reach_is_within_tolerance(spark, folder):
    estimates = audience.approx_reach_rollup(spark, folder)
    for approx, (row_count, reach) in join_estimates_to_exact(
        estimates, folder, audience_sql.REACH_ROLLUP_TRUTH
    ):
        assert approx == (row_count, pytest.approx(reach, rel=0.05, abs=2))


def test_approx_overlap_is_within_tolerance(spark, folder):
    estimates = audience.approx_audience_overlap(spark, folder)
    for approx, exact in join_estimates_to_exact(
        estimates, folder, audience_sql.AUDIENCE_OVERLAP_TRUTH
    ):
        union_size, intersection_size, jaccard = approx
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.03 * exact[0], 3)
        )
        assert (
            0 <= intersection_size <= union_size
            and jaccard == intersection_size / union_size
        )


def test_approx_value_quantiles_are_within_rank_error(spark, folder):
    estimates = audience.approx_value_quantiles(spark, folder)
    groups = join_estimates_to_exact(
        estimates, folder, audience_sql.VALUE_QUANTILES_TRUTH
    )
    for approx, (row_count, values) in groups:
        assert approx[:2] == (row_count, len(values))
        for p, value in zip((0.25, 0.5, 0.75, 0.99), approx[2:], strict=True):
            min_rank = math.floor((p - 0.001) * len(values))
            max_rank = math.ceil((p + 0.001) * len(values))
            assert value in (values[max(min_rank, 1) - 1 : max_rank] or [None])


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    """C1 reaches viewers 0 to 300,000 and C2 reaches viewers 200,000 to 500,000."""

    def make_viewer_ids(start, end):
        return spark.range(start, end).select(
            F.concat(F.lit("V"), "id").alias("viewer_id")
        )

    star = make_small_star(spark)
    events = make_viewer_ids(0, 300_000).withColumn("ad_id", F.lit("A1"))
    events = events.union(
        make_viewer_ids(200_000, 500_000).withColumn("ad_id", F.lit("A2"))
    )
    events = events.withColumn("timestamp", F.expr("TIMESTAMP_NTZ '2024-01-01'"))
    exposures = union_by_name([star.exposures, events])
    viewers = union_by_name([star.viewers, make_viewer_ids(0, 500_000)])
    star = StarSchema(exposures, viewers, star.ads, star.campaigns)

    def compute_estimates(star_schema):
        summaries = sketches.audience_summaries(star_schema)
        assert summaries.agg(F.max(F.length("viewers"))).first()[0] < 600_000
        is_total = "campaign_id IS NULL AND exposure_month IS NULL"
        reach = (
            sketches.compute_reach_rollup(sketches.build_daily_sketches(star_schema))
            .filter(is_total)
            .first()
        )
        overlap = sketches.estimate_overlap(summaries).first()
        return reach.approx_viewers, overlap.approx_union, overlap.approx_common

    baseline = compute_estimates(star)
    assert baseline == pytest.approx((500_000, 500_000, 100_000), abs=15_000)
    assert (
        compute_estimates(star.over(exposures.union(exposures).repartition(3)))
        == baseline
    )
