"""Compare each SQL-expressible job with its reference query on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from adloom.plans import JOBS
from tests.compare import assert_matches_sql, get_physical_plan

# These jobs compute approximations, fit models, generate random data or list files, and are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_audience_overlap",
    "approx_reach_rollup",
    "approx_value_quantiles",
    "attribution_learned_effects",
    "attribution_markov",
    "attribution_shapley",
    "campaign_raw_compaction",
    "conversion_propensity",
    "generate_exposures",
    "share_file_manifest",
    "viewer_age_estimate",
    "viewer_segments",
}


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def compare(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(result_df, folder, get_reference_sql(name))
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(
            compare, spark, name, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_exempt_jobs_lack_reference_sql():
    assert {
        name for name in JOBS if get_reference_sql(name) is None
    } == JOBS_WITHOUT_SQL


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
