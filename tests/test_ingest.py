"""Tests that streaming ingestion deduplicates exposures and joins viewers in a single shuffle."""

import re

from adloom.operators.joins import key_hash
from adloom.operators.shards import ShardPlan
from adloom.operators.star import FACT_TABLE
from adloom.session import create_literal_df
from adloom.streaming import facts
from tests.compare import assert_rows_equal
from tests.sessions import recorded_writes, settings
from tests.tables import make_small_star
from tests.test_streaming import ManualStreamSource, exposure


def test_ingest_handles_hot_keys_without_shuffling_by_exposure_id(
    spark, schema, monkeypatch
):
    viewers_df = create_literal_df(
        spark, [("V20",), ("busy stranger",)], "viewer_id string"
    )
    hot_key_hashes = [
        row[0] for row in viewers_df.select(key_hash(["viewer_id"])).collect()
    ]
    monkeypatch.setattr(
        ShardPlan, "of", lambda df, key: ShardPlan(key, 2, hot_key_hashes)
    )
    matched_rows = [exposure("busy", 0), exposure("ordinary", 0, viewer="V40")]
    unmatched_rows = [
        exposure(f"of {viewer_id}", 0, viewer=viewer_id)
        for viewer_id in ("busy stranger", "other", None)
    ]
    unmatched_rows.append(("no campaign", "A0", *exposure("", 0)[2:]))
    stream = make_small_star(spark).over(
        ManualStreamSource(schema, "exposures").deliver(
            *(matched_rows + unmatched_rows) * 2
        )
    )
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, recorded_writes() as plans:
        facts.ingest_exposures(schema, stream).catch_up()
    saved_df = schema.table(FACT_TABLE).select("exposure_id", "age")
    assert_rows_equal(saved_df, [("busy", 20), ("ordinary", 40)])
    assert_rows_equal(schema.table(facts.QUARANTINE_TABLE), unmatched_rows)
    (plan,) = plans
    assert not re.search(r"hashpartitioning\(exposure_id#\d+, \d+\)", plan)
