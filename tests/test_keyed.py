"""Tables that take upserts and deletes, with and without history."""

from datetime import datetime

import pytest

from adloom.errors import HistoryWouldBeLost, VersionUnavailable
from adloom.session import create_literal_df
from adloom.sources.keyed import MergedTable, VersionedTable
from tests.compare import (
    assert_rows_equal,
    data_files,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.sessions import crash_before_publishing, reopen_schema, settings

INITIAL_ROWS = [("a", "start"), ("b", "start"), ("c", "untouched")]


def rows(spark):
    return create_literal_df(spark, INITIAL_ROWS, "id string, text string")


def changes(spark, *batch):
    return create_literal_df(
        spark, batch, "id string, text string, seq bigint, deleted boolean"
    )


@pytest.mark.parametrize("fold_every", [2, 100])
def test_late_change_does_not_overwrite_newer_update_or_delete(
    spark, schema, fold_every
):
    table = MergedTable(schema, "things", fold_every)
    table.start(rows(spark), ["id"], {"seq": "bigint"})
    table.merge(changes(spark, ("a", None, 5, True), ("b", None, 5, False)), 1)
    table.merge(changes(spark, ("d", "new", 6, False), ("e", None, 6, True)), 2)
    table.merge(changes(spark, ("a", "late", 4, False), ("b", "late", 4, False)), 3)
    assert not table.merge(changes(spark, ("c", None, 9, True)), 2)
    assert_rows_equal(table.read(), [("b", None), ("c", "untouched"), ("d", "new")])
    with pytest.raises(ValueError, match="cannot be started again"):
        table.start(rows(spark), ["id"], {"seq": "bigint"})


def test_compacted_table_is_read_without_join_or_shuffle(spark, schema):
    table = MergedTable(schema, "things")
    expected = [("b", "new"), ("c", "untouched")]
    table.start(rows(spark), ["id"], {"seq": "bigint"})
    table.merge(changes(spark, ("a", None, 5, True), ("b", "new", 5, False)), 1)
    with crash_before_publishing(table.changes, version=1):
        table.fold()
    assert_rows_equal(table.read(), expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" in get_physical_plan(table.read())
        table.fold()
        assert "Exchange" not in get_physical_plan(
            table.read()
        ) and "Join" not in get_physical_plan(table.read())
    assert not table.merge(changes(spark, ("c", None, 9, True)), 1)
    assert_rows_equal(table.read(), expected)


def test_reloaded_table_discards_previous_changes(spark, schema):
    table = MergedTable(schema, "things")
    for _ in range(2):
        table.start(schema.save("things", rows(spark)), ["id"], {"seq": "bigint"})
        assert_rows_equal(table.read(), INITIAL_ROWS)
        assert table.merge(changes(spark, ("a", None, 5, True)), 1)


@pytest.fixture
def history(spark, schema):
    table = VersionedTable(schema, "things")
    table.start(rows(spark), ["id"])
    first_batch_df = changes(spark, ("a", "one", 0, False), ("b", None, 0, True))
    table.commit(first_batch_df, 1, datetime(2024, 9, 1))
    table.commit(changes(spark, ("a", "three", 0, False)), 3, datetime(2024, 9, 3))
    table.commit(changes(spark, ("b", "back", 0, False)), 4, datetime(2024, 9, 4))
    return table


def test_reopened_table_supports_time_travel_by_version_and_timestamp(
    history, monkeypatch
):
    table = VersionedTable(reopen_schema(history.schema, monkeypatch), "things")
    assert_rows_equal(table.read(0), INITIAL_ROWS)
    assert_rows_equal(table.read(2), [("a", "one"), ("c", "untouched")])
    assert_rows_equal(table.read(), [("a", "three"), ("b", "back"), ("c", "untouched")])
    timestamps = [datetime(2024, 8, 31), datetime(2024, 9, 2), datetime(2024, 9, 3)]
    assert [table.version_at(timestamp) for timestamp in timestamps] == [0, 1, 3]


def test_snapshot_preserves_all_versions_and_reads_latest_without_join_or_shuffle(
    history, monkeypatch
):
    expected_by_version = {
        version: collect_sorted_rows(history.read(version))
        for version in (0, 1, 2, 3, 4, None)
    }
    history.fold_if_large()
    assert not history.schema.exists(history.snapshot)
    monkeypatch.setattr("adloom.session.MAX_BROADCAST_FILE_BYTES", 0)
    with crash_before_publishing(history.snapshot, version=4):
        history.fold_if_large()
    assert_rows_equal(history.read(), expected_by_version[None])
    history.fold_if_large()
    reopened = VersionedTable(reopen_schema(history.schema, monkeypatch), "things")
    assert "Exchange" not in get_physical_plan(
        reopened.read()
    ) and "Join" not in get_physical_plan(reopened.read())
    for version, expected in expected_by_version.items():
        assert_rows_equal(reopened.read(version), expected)


def test_small_commit_after_large_history_is_broadcast(spark, history, monkeypatch):
    monkeypatch.setattr("adloom.session.MAX_BROADCAST_FILE_BYTES", 20_000)
    large_batch_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS id", "'' AS text", "true AS deleted"
    )
    history.commit(large_batch_df, 5)
    history.fold_if_large()
    history.commit(changes(spark, ("a", None, 0, True)), 6)
    assert_rows_equal(history.read(), [("b", "back"), ("c", "untouched")])
    history.fold_if_large()
    assert history.schema.definition(history.snapshot).version == 5
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for version, source_table in (
            (None, history.snapshot),
            (6, history.snapshot),
            (3, history.base),
        ):
            plan = get_physical_plan(history.read(version))
            assert (
                source_table in plan
                and "BroadcastHashJoin" in plan
                and "SortMergeJoin" not in plan
            )
    assert_rows_equal(history.read(), [("b", "back"), ("c", "untouched")])


@pytest.mark.parametrize("keep", [1, 2, 3])
def test_snapshot_is_dropped_when_retention_cutoff_reaches_its_version(
    spark, history, keep
):
    history.fold()
    history.commit(changes(spark, ("a", "five", 0, False)), 5)
    history.fold_if_large()
    expected_by_version = {
        version: collect_sorted_rows(history.read(version))
        for version in (None, *(3, 4, 5)[-keep:])
    }
    history.expire(keep)
    assert history.schema.exists(history.snapshot) == (keep == 3)
    for version, expected in expected_by_version.items():
        assert_rows_equal(history.read(version), expected)


def test_versioned_table_rejects_overwrite_but_can_be_dropped(spark, schema, history):
    with pytest.raises(HistoryWouldBeLost):
        schema.save("things", rows(spark))
    schema.drop("things")
    assert not history.exists() and not data_files(schema.location)


def test_expire_deletes_data_used_only_by_expired_versions(spark, schema, history):
    history.expire(keep=2)
    files = data_files(schema.location)
    on_disk_df = spark.read.schema("text string").parquet(*map(str, files))
    assert_rows_equal(on_disk_df, [("three",), ("untouched",), ("back",)])
    assert_rows_equal(history.read(3), [("a", "three"), ("c", "untouched")])
    with pytest.raises(VersionUnavailable):
        history.read(1)
    history.expire(keep=2)
    assert data_files(schema.location) == files
    assert (history.expired_versions(), list(history.versions())) == ([0, 1], [3, 4])
    with pytest.raises(ValueError, match="must be kept"):
        history.expire(keep=0)


def test_expire_on_reopened_table_lists_exactly_the_obsolete_files(
    spark, history, monkeypatch
):
    reopened = VersionedTable(reopen_schema(history.schema, monkeypatch), "things")
    reopened.expire(keep=2)
    obsolete_files = set().union(*map(data_files, reopened.schema.retired()))
    active_files = data_files(reopened.schema.location) - obsolete_files
    on_disk_df = spark.read.schema("text string").parquet(*map(str, active_files))
    assert_rows_equal(on_disk_df, [("three",), ("untouched",), ("back",)])
