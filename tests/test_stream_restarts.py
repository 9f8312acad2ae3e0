"""Tests for the checkpoint state that a stopped stream restarts from."""

from adloom.streaming import metrics
from tests.compare import uri_to_path
from tests.sessions import settings
from tests.tables import make_small_star
from tests.test_streaming import ManualStreamSource, exposure


def test_catch_up_checkpoints_state_as_snapshots_without_changelogs(spark, schema):
    star = make_small_star(spark).over(
        ManualStreamSource(schema, "exposures").deliver(exposure("only", 0))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        metrics.aggregate_hourly_delivery(schema, star).catch_up()
    state_dir = (
        uri_to_path(schema.location) / "checkpoints" / metrics.HOURLY_TABLE / "state"
    )
    assert len(list(state_dir.rglob("1.zip"))) == 2 and not list(
        state_dir.rglob("*.changelog")
    )
