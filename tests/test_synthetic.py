"""Tests for synthetic data generation: constraints, distributions and reproducibility."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adloom.plans import datasets
from adloom.sources.columns import (
    AD_TABLES,
    COLUMNS,
    DEVICE_TYPES,
    REFERENCES,
    id_column,
)
from adloom.sources.synthetic import TableSizes, audit_generated_table, generate_table
from tests.compare import (
    assert_rows_equal,
    run_duckdb_query,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.sessions import settings

SIZES = TableSizes(
    campaigns=1200, ads=60, viewers=3000, exposures=20_000, conversions=2000
)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: generate_table(spark, name, SIZES).toArrow().to_pandas()
        for name in AD_TABLES
    }


@pytest.mark.parametrize("name", AD_TABLES)
def test_table_has_declared_schema_unique_ids_no_nulls_and_no_shuffle(
    spark, tables, name
):
    df = generate_table(spark, name, SIZES)
    assert df.dtypes == [
        column for column in COLUMNS[name].items() if column[0] != "received_at"
    ]
    assert "Exchange" not in get_physical_plan(df)
    assert (
        tables[name][id_column(name)].nunique() == len(tables[name]) == SIZES.of(name)
    )
    assert not tables[name].isna().any(axis=None)


@pytest.mark.parametrize(("child", "parent"), REFERENCES)
def test_referential_integrity(tables, child, parent):
    foreign_key = id_column(parent)
    assert tables[child][foreign_key].isin(tables[parent][foreign_key]).all()


def test_every_conversion_has_one_attribution(tables):
    assert tables["attributions"]["conversion_id"].is_unique


def test_values_cover_expected_ranges(tables):
    assert set(tables["viewers"]["age"]) == set(range(18, 81))
    assert set(tables["ads"]["ad_duration"]) == {15, 30, 60}
    assert tables["campaigns"]["budget"].between(10_000, 1_000_000).all()
    assert tables["attributions"]["attribution_weight"].between(0, 1).all()
    assert tables["conversions"]["value"].between(0, 100).all()
    assert tables["conversions"]["value"].mean() == pytest.approx(50, abs=3)
    timestamps = tables["exposures"]["timestamp"]
    assert timestamps.between(datetime(2024, 1, 1), datetime(2024, 8, 24)).all()
    assert (timestamps.dt.microsecond == 0).all()


def test_random_values_are_independent_across_columns_and_rows(tables):
    exposures = tables["exposures"].sort_values("exposure_id")
    device = exposures["device_type"]
    for other in (exposures["ad_id"], exposures["timestamp"].dt.second, device.shift()):
        counts = pd.crosstab(device, other).to_numpy()
        chi_square = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
        assert chi_square < counts.size + 5 * math.sqrt(2 * counts.size)


def test_output_depends_on_seed_but_not_parallelism(spark):
    def generate_rows(seed, parallelism):
        with settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return collect_sorted_rows(
                generate_table(spark, "conversions", SIZES, seed)
            )

    assert (
        generate_rows(42, parallelism=1)
        == generate_rows(42, parallelism=7)
        != generate_rows(43, parallelism=7)
    )


def test_rejects_empty_parent_table(spark):
    with pytest.raises(ValueError, match="at least one row"):
        generate_table(spark, "exposures", TableSizes(viewers=0))


def test_audit_detects_invalid_rows(spark):
    sizes = TableSizes(campaigns=3, ads=5)
    ads_df = generate_table(spark, "ads", sizes)
    ad_id = F.col("ad_id")
    invalid_df = ads_df.withColumns(
        {
            "campaign_id": F.when(ad_id == "AD0001", "CAMP004").otherwise(
                F.col("campaign_id")
            ),
            "ad_format": F.when(ad_id != "AD0002", F.col("ad_format")),
        }
    )
    report_df = audit_generated_table(
        "ads", invalid_df.union(ads_df.where(ad_id == "AD0005")), sizes
    )
    assert_rows_equal(report_df, [("ads", 6, 5, "AD0005", 2)])


def test_generated_exposures_match_input_table_sizes(spark, odd_dir):
    table_names = ("exposures", "ads", "viewers")
    num_rows, num_ads, num_viewers = (
        run_duckdb_query(odd_dir, f"FROM {name}").num_rows for name in table_names
    )
    exposures = datasets.generate_exposures(spark, odd_dir).toArrow().to_pandas()
    assert sorted(exposures["exposure_id"]) == [
        f"EXP{n:06d}" for n in range(1, num_rows + 1)
    ]
    assert set(exposures["ad_id"]) == {f"AD{n:04d}" for n in range(1, num_ads + 1)}
    assert set(exposures["viewer_id"]) == {
        f"VIEW{n:05d}" for n in range(1, num_viewers + 1)
    }
    for device in DEVICE_TYPES:
        assert abs(
            (exposures["device_type"] == device).sum() - num_rows / 4
        ) <= 3 * math.sqrt(num_rows)


def test_empty_input_generates_no_exposures(spark, empty_dir):
    assert datasets.generate_exposures(spark, empty_dir).isEmpty()
