"""Tests that shard sizes stay bounded and reports are unchanged when a viewer exceeds the shard size."""

import pytest
from pyspark.sql import functions as F

from adloom.operators import shards
from adloom.operators.joins import key_hash
from adloom.operators.shards import ShardPlan
from adloom.plans import JOBS, audience_sql, kpis_sql, recipients_sql
from adloom.sources.files import InputFolder
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows

REPORTS = [
    ("viewing_sessions", audience_sql),
    ("campaign_top_content", audience_sql),
    ("viewer_disclosure_report", recipients_sql),
    ("campaign_daily_reach", audience_sql),
    ("campaign_flight_delivery", audience_sql),
    ("share_inventory", recipients_sql),
    ("campaign_kpi_rollup", kpis_sql),
    ("request_transfer_size", recipients_sql),
    ("share_usage_report", recipients_sql),
    ("share_overlap_audit", recipients_sql),
    ("share_withdrawal", recipients_sql),
]


@pytest.fixture
def with_busy_viewers(spark, odd_dir, monkeypatch):
    """Return a job runner that treats the five most frequent viewers as hot keys too large for one shard."""
    exposures_df = InputFolder(spark, odd_dir).table("exposures")
    counts_df = exposures_df.groupBy(key_hash(["viewer_id"])).count()
    hot_key_hashes = [row[0] for row in counts_df.orderBy(F.desc("count")).take(5)]
    requested_keys = []

    def fake_shard_plan(df, key):
        requested_keys.append(key)
        return ShardPlan(key, 3, hot_key_hashes)

    def run_job(name):
        monkeypatch.setattr(ShardPlan, "of", fake_shard_plan)
        result_df = JOBS[name](spark, odd_dir)
        assert requested_keys == ["viewer_id"]
        return result_df

    return run_job


@pytest.mark.parametrize("size", [150_000, 900_000])
def test_shard_size_is_bounded_regardless_of_table_size_or_key_skew(
    spark, monkeypatch, size
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 20_000)
    df = spark.range(size, numPartitions=size // 30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )

    def count_by_key_and_partition(sharded_df):
        return (
            sharded_df.withColumn("task", F.spark_partition_id())
            .groupBy("k", "task")
            .count()
        )

    counts_df = ShardPlan.of(df, "k").summarise(df, count_by_key_and_partition)
    shard_sizes = [
        count
        for *_, count in collect_sorted_rows(
            counts_df.groupBy("task", F.col("k") == 0).sum("count")
        )
    ]
    assert sum(shard_sizes) == size and max(shard_sizes) < 25_000


def test_rows_with_null_keys_are_excluded(spark):
    df = spark.range(6).selectExpr("nullif(id % 3, 0) AS k")
    counts_df = ShardPlan.of(df, "k").summarise(
        df, lambda sharded_df: sharded_df.groupBy("k").count()
    )
    assert_rows_equal(counts_df, [(1, 2), (2, 2)])


@pytest.mark.parametrize(("name", "statements"), REPORTS)
def test_reports_match_reference_sql_with_hot_keys(
    with_busy_viewers, odd_dir, name, statements
):
    assert_matches_sql(
        with_busy_viewers(name), odd_dir, getattr(statements, name.upper())
    )


@pytest.mark.parametrize("name", ["attribution_markov", "viewer_age_estimate"])
def test_model_results_are_unaffected_by_hot_key_handling(
    spark, with_busy_viewers, odd_dir, name
):
    expected = collect_sorted_rows(JOBS[name](spark, odd_dir))
    assert_rows_equal(with_busy_viewers(name), expected)
