"""Tests for query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from adloom.operators import claims, kpis, reach
from adloom.operators.joins import join_salted, union_by_name
from adloom.operators.ordered import with_lag_or_lead
from adloom.operators.star import StarSchema
from adloom.plans import audience_sql
from adloom.session import (
    prepare_join_lookup,
    broadcast_if_small,
    checkpoint,
    default_settings,
    shared_folder,
)
from adloom.sources.columns import AD_TABLES
from adloom.sources.files import InputFolder
from adloom.sources.synthetic import TableSizes, generate_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    uri_to_path,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.sessions import lose_shuffle_output, settings

# Lower Spark's size thresholds so that small test tables behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Generate tables where one viewer has a third of the exposures and one exposure a third of the attributions."""
    sizes = TableSizes(viewers=2000, exposures=30_000, conversions=30_000)
    tables = {name: generate_table(spark, name, sizes) for name in AD_TABLES}
    for name, column, hot_key in (
        ("exposures", "viewer_id", "VIEW00001"),
        ("attributions", "exposure_id", "EXP000001"),
    ):
        use_hot_key = F.hash(tables[name].columns[0]) % 3 == 0
        tables[name] = tables[name].withColumn(
            column, F.when(use_hot_key, hot_key).otherwise(F.col(column))
        )
    with settings(spark, LARGE_SCALE_CONF):
        yield tables


def get_skew_join_keys(df):
    """Execute the query and return the first key of each join where AQE split a skewed partition."""
    df.toArrow()
    return re.findall(r"Join\(skew=true\) \[(\w+)", get_physical_plan(df))


def test_kpis_prune_exposures_scan_to_two_columns(spark, small_dir):
    plan = get_physical_plan(
        kpis.campaign_kpis(StarSchema.of(InputFolder(spark, small_dir)))
    )
    assert "ReadSchema: struct<ad_id:string,viewer_id:string>" in plan
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_fact_join_distributes_heavily_duplicated_row_across_partitions(spark, skewed):
    duplicates_df = spark.range(30_000, numPartitions=8).selectExpr(
        "'EXP000001' AS exposure_id", "'AD0001' AS ad_id", "'VIEW00002' AS viewer_id"
    )
    exposures_df = union_by_name([skewed["exposures"], duplicates_df])
    facts_df = StarSchema(
        exposures_df, skewed["viewers"], skewed["ads"], skewed["campaigns"]
    ).facts()
    partition_sizes = [
        row["count"]
        for row in facts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    """Cover three hot keys: one with two lookup matches, one with no match, and null."""
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id % 999 END AS k"
    df = spark.range(40_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(600).selectExpr("nullif(id % 500, 3) AS k", "id AS partner")
    with settings(spark, LARGE_SCALE_CONF):
        salted_df = join_salted(df, lookup_df, ["k"], how)
        assert "salt" in get_physical_plan(salted_df)
        assert_rows_equal(salted_df, collect_sorted_rows(df.join(lookup_df, "k", how)))
    assert "salt" not in get_physical_plan(join_salted(df, lookup_df, ["k"], how))


def test_salted_join_does_not_drop_or_duplicate_rows_on_partial_recompute(spark):
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, 7, id % 500) AS k", "id")
    actual_ids = []
    with settings(spark, LARGE_SCALE_CONF):
        salted_df = join_salted(df, spark.range(500).toDF("k"), ["k"])
        assert "salt" in get_physical_plan(salted_df)
        for row in salted_df.toLocalIterator():
            actual_ids.append(row.id)
            if len(actual_ids) % 5000 == 0:
                lose_shuffle_output(spark)
    assert sorted(actual_ids) == list(range(30_000))


def test_claims_audit_uses_skew_join_for_hot_exposure_id(skewed):
    audit_df = claims.audit_claims(
        skewed["attributions"], skewed["conversions"], skewed["exposures"]
    )
    assert "exposure_id" in get_skew_join_keys(audit_df)


def test_lag_distributes_hot_key_with_identical_timestamps_across_partitions(skewed):
    df = (
        skewed["exposures"]
        .join(skewed["viewers"], "viewer_id")
        .withColumn("at", F.lit(0))
    )
    lagged_df = with_lag_or_lead(df, "previous", "ad_id", "viewer_id", ["exposure_id"])
    result_pdf = (
        lagged_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    hot_key_pdf = result_pdf[result_pdf["viewer_id"] == "VIEW00001"]
    assert hot_key_pdf["task"].value_counts().max() < 0.1 * len(hot_key_pdf)


def test_overlap_is_exact_when_campaign_count_exceeds_matrix_width(spark, odd_dir):
    overlap_df = reach.compute_audience_overlap(
        StarSchema.of(InputFolder(spark, odd_dir)), matrix_width=7
    )
    assert_matches_sql(overlap_df, odd_dir, audience_sql.CAMPAIGN_AUDIENCE_OVERLAP)


def test_lookup_is_broadcast_only_within_byte_limit(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        return get_physical_plan(
            spark.range(10**9).join(
                prepare_join_lookup(lookup_df, max_bytes=1000), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(200)


def test_stored_table_is_broadcast_only_when_small(spark):
    def get_join_plan(right_df):
        with settings(spark, LARGE_SCALE_CONF):
            return get_physical_plan(
                spark.range(10**9).join(broadcast_if_small(right_df), "id")
            )

    assert "BroadcastHashJoin" in get_join_plan(spark.range(1000))
    assert "Broadcast" not in get_join_plan(spark.range(10**7))
    assert "Broadcast" not in get_join_plan(
        spark.range(10**15).join(spark.range(10**15), "id")
    )


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(uri_to_path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(uri_to_path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert shared_folder(spark) == checkpoint_dir and df.count() == 3


def test_default_settings_do_not_override_explicit_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "77")
    assert spark.conf.get(unset_key, None) is None
