"""Tests that no task loads the full viewers table once it exceeds one shard, regardless of file size."""

import re

import pytest

from adloom.operators import shards
from adloom.operators.star import StarSchema
from adloom.plans import JOBS, audience_sql, kpis_sql, recipients_sql
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.tables import make_df

REPORTS = [
    ("campaign_daily_reach", audience_sql),
    ("recipient_column_permissions", recipients_sql),
    ("share_usage_report", recipients_sql),
    ("share_overlap_audit", recipients_sql),
    ("campaign_kpi_rollup", kpis_sql),
    ("share_withdrawal", recipients_sql),
]


@pytest.mark.parametrize(("name", "statements"), REPORTS)
def test_large_viewers_table_is_not_broadcast(
    spark, monkeypatch, small_dir, name, statements
):
    original_lookup = StarSchema.of_known_viewers
    plans = []

    def lookup_spy(*args, **kwargs):
        df = original_lookup(*args, **kwargs)
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(shards, "SHARD_ROWS", 200)
    monkeypatch.setattr(StarSchema, "of_known_viewers", lookup_spy)
    assert_matches_sql(
        JOBS[name](spark, small_dir), small_dir, getattr(statements, name.upper())
    )
    assert plans and not any(
        re.search(r"BroadcastHashJoin \[viewer_id", plan) for plan in plans
    )


def test_shard_count_scales_with_viewers_and_duplicate_viewers_count_once(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_ROWS", 10)
    star = StarSchema(
        make_df(
            spark,
            "exposures",
            [("E1", "A1", "V1"), ("E2", "A1", "gone"), ("E3", "A1", None)],
        ),
        make_df(
            spark, "viewers", [(f"V{n}",) for n in range(400)] + [("V1",), (None,)]
        ),
        make_df(spark, "ads", [("A1", "C1")]),
        make_df(spark, "campaigns", [("C1",)]),
    )
    assert star.shards.count > 40
    assert_rows_equal(star.per_viewer("campaign_id"), [("V1", "C1", 1)])
