"""Tests for catalog tables: overwrites, appends, partial failures and recovery after a restart."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adloom import session
from adloom.errors import (
    DataCheckFailed,
    HistoryWouldBeLost,
    SchemaMismatch,
    VersionUnavailable,
)
from adloom.maintenance.compaction import compact
from adloom.session import create_literal_df
from adloom.sources.catalog import Schema
from adloom.sources.files import InputFolder
from adloom.sources.folders import Folder
from adloom.sources.loading import load_tables, open_schema_with_inputs
from tests import tables
from tests.compare import assert_rows_equal, data_files, uri_to_path
from tests.sessions import crash_before_publishing, reopen_schema

EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "007",
    "7",
    "null",
    "a/b=c%41+d",
    "it's",
    "{a,b}*",
    "A",
    "a",
]
EDGE_CASE_KEYS += ["_", "__", "__HIVE_DEFAULT_PARTITION__"]

parametrize_layout = pytest.mark.parametrize(
    "layout", [(), ("k",)], ids=["plain", "partitioned"]
)


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "k string, n bigint")


def test_table_can_overwrite_itself_with_case_insensitive_name(spark, schema):
    schema.save("Things", pairs(spark, ("a", 1), ("b", 2)))
    original_files = data_files(schema.location)
    schema.save(
        "THINGS", schema.table("things").withColumn("n", F.col("n") * 10), ["k"]
    )
    assert_rows_equal(spark.table(f"{schema.name}.tHiNgS"), [("a", 10), ("b", 20)])
    assert schema.names() == ["things"]
    assert not original_files & data_files(schema.location)


def test_existing_table_is_unchanged_during_and_after_failed_validation(spark, schema):
    schema.save("things", pairs(spark, ("old", 1)))
    files = data_files(schema.location)

    def fail_validation(staged_df):
        assert_rows_equal(staged_df, [("new", 2)])
        assert_rows_equal(schema.table("things"), [("old", 1)])
        raise DataCheckFailed

    with pytest.raises(DataCheckFailed):
        schema.save("things", pairs(spark, ("new", 2)), check=fail_validation)
    assert_rows_equal(schema.table("things"), [("old", 1)])
    assert data_files(schema.location) == files


def test_edge_case_partition_values_round_trip(spark, schema, monkeypatch):
    rows = [(key, number) for number, key in enumerate(EDGE_CASE_KEYS)]
    assert_rows_equal(schema.save("things", pairs(spark, *rows), ["k"]), rows)
    assert_rows_equal(schema.files("things"), rows)
    assert_rows_equal(schema.partitions("things"), [(key,) for key in EDGE_CASE_KEYS])
    assert_rows_equal(reopen_schema(schema, monkeypatch).table("things"), rows)


@parametrize_layout
def test_appends_are_versioned_and_idempotent(spark, schema, layout):
    assert schema.append("things", pairs(spark, ("a", 1)), 1, layout)
    assert schema.append("things", pairs(spark, ("a", 5)), 5)
    assert not schema.append("things", pairs(spark, ("a", 1)), 1)
    assert_rows_equal(schema.table("things"), [("a", 1), ("a", 5)])
    assert_rows_equal(schema.table("things", version=4), [("a", 1)])
    with pytest.raises(VersionUnavailable):
        schema.table("things", version=0)
    with pytest.raises(ValueError, match="already at version 5"):
        schema.append("things", pairs(spark, ("a", 3)), 3)
    with pytest.raises(SchemaMismatch):
        schema.append("things", pairs(spark, ("a", 6)).drop("n"), 6)


@parametrize_layout
def test_interrupted_append_is_not_visible(spark, schema, layout, monkeypatch):
    schema.append("things", pairs(spark, ("a", 1)), 1, layout)
    with crash_before_publishing("things", version=2):
        schema.append("things", pairs(spark, ("a", 2)), 2)
    assert_rows_equal(schema.table("things"), [("a", 1)])
    reopened = reopen_schema(schema, monkeypatch)
    assert reopened.append("things", pairs(spark, ("a", 2)), 2)
    assert_rows_equal(reopened.table("things"), [("a", 1), ("a", 2)])


def test_compaction_merges_files_and_preserves_version_history(spark, schema):
    for version in (1, 2, 3):
        schema.append("things", pairs(spark, ("a", version)), version, ["k"])
    assert compact(schema, "things", target_bytes=1) == 0
    assert compact(schema, "things") == 1
    assert len(data_files(schema.location)) == 1
    assert not schema.append("things", pairs(spark, ("a", 2)), 2)
    assert_rows_equal(schema.table("things"), [("a", 1), ("a", 2), ("a", 3)])
    assert_rows_equal(schema.table("things", version=2), [("a", 1), ("a", 2)])


def test_compaction_rewrites_only_fragmented_partitions_across_restarts(
    spark, schema, monkeypatch
):
    def make_batch(version, keys):
        rows.extend((key, version) for key in keys)
        return pairs(spark, *rows[-len(keys) :])

    rows = []
    schema.append("things", make_batch(1, ["busy", *EDGE_CASE_KEYS]), 1, ["k"])
    untouched_files = {
        path for path in data_files(schema.location) if path.parent.name != "k=busy"
    }
    schema.append("things", make_batch(2, ["busy"]), 2)
    with crash_before_publishing("things", version=2):
        compact(schema, "things")
    assert_rows_equal(schema.table("things"), rows)

    second_run = reopen_schema(schema, monkeypatch)
    assert [compact(second_run, "things"), compact(second_run, "things")] == [1, 0]
    active_files = {uri_to_path(uri) for uri in second_run.table("things").inputFiles()}
    assert untouched_files < active_files and len(active_files - untouched_files) == 1
    assert [folder.rpartition("/")[2] for folder in second_run.retired()] == ["k=busy"]

    third_run = reopen_schema(schema, monkeypatch)
    third_run.append("things", make_batch(3, ["new", *EDGE_CASE_KEYS]), 3)
    assert_rows_equal(third_run.table("things"), rows)
    assert_rows_equal(third_run.files("things", mergeSchema="false"), rows)
    assert compact(third_run, "things") == len(EDGE_CASE_KEYS)
    assert_rows_equal(third_run.table("things"), rows)


def test_versioned_table_must_be_dropped_before_overwrite(spark, schema):
    for version in (1, 2):
        schema.append("things", pairs(spark, ("a", version)), version)
    with pytest.raises(HistoryWouldBeLost):
        schema.save("things", pairs(spark))
    schema.drop("things")
    assert schema.names() == [] and not data_files(schema.location)
    assert_rows_equal(schema.save("things", pairs(spark, ("b", 1))), [("b", 1)])


def test_reopening_restores_views_that_depend_on_newer_views(spark, schema):
    schema.define_view("inner_view", "SELECT 1 AS n")
    schema.define_view("outer_view", f"SELECT n FROM {schema.qualified('inner_view')}")
    schema.define_view("inner_view", "SELECT 2 AS n")
    for name in schema.names():
        spark.sql(f"DROP VIEW {schema.qualified(name)}")
    assert_rows_equal(Schema(spark, schema.name).table("outer_view"), [(2,)])


def test_only_folders_created_by_current_run_can_be_deleted(spark, tmp_path):
    owned_folder = Folder.new(spark, str(tmp_path), "own-")
    assert not Folder(
        spark, str(tmp_path)
    ).delete_if_own() and not owned_folder.delete_if_own("..")
    assert owned_folder.delete_if_own() and list(tmp_path.iterdir()) == []


def test_rejects_node_local_schema_location_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.chdir(tmp_path)
    Schema(spark, "on_a_mount", str(tmp_path / "mounted"))
    with pytest.raises(RuntimeError, match="on one machine"):
        Schema(spark, "by_default", str(tmp_path / "spark-warehouse" / "by_default.db"))
    monkeypatch.setattr(session, "shared_folder", lambda _: "hdfs:///shared")
    with pytest.raises(RuntimeError, match="on one machine"):
        Schema(spark, "on_a_mount")


def test_files_from_previous_run_are_retired_but_not_deleted(
    spark, schema, monkeypatch
):
    schema.save("things", pairs(spark, ("old", 1)))
    old_files = data_files(schema.location)
    reopened = reopen_schema(schema, monkeypatch)
    assert_rows_equal(reopened.save("things", pairs(spark, ("new", 2))), [("new", 2)])
    (retired_folder,) = reopened.retired()
    assert data_files(retired_folder) == old_files


@pytest.mark.parametrize("name", ["", "a.b", "a b", "../a", "a`; DROP TABLE b"])
def test_rejects_invalid_identifiers(spark, schema, name):
    with pytest.raises(ValueError, match="not a valid"):
        schema.table(name)
    with pytest.raises(ValueError, match="not a valid"):
        Schema(spark, name)


def test_reload_overwrites_previous_load(spark, schema, tmp_path):
    for viewer_id in ("first", "second"):
        folder = InputFolder(
            spark, tables.write(tmp_path, viewers=[(viewer_id, 30), ("", 31)])
        )
        load_tables(folder, schema, ["viewers"])
    assert_rows_equal(
        schema.table("viewers"), [("second", 30, None, None), ("", 31, None, None)]
    )
    assert schema.preview("viewers", 1).count() == 1


@pytest.mark.parametrize(
    ("age", "fault"), [({}, "missing"), ({"age": ["30"]}, "string")]
)
def test_loads_nothing_on_schema_mismatch(spark, schema, tmp_path, age, fault):
    folder = InputFolder(spark, tables.write(tmp_path))
    viewers = pa.table(
        {"viewer_id": ["V1"], "gender": ["F"], "location": ["Elm"], **age}
    )
    pq.write_table(viewers, folder.path("viewers"))
    with pytest.raises(SchemaMismatch, match=f"age should be bigint but is {fault}"):
        load_tables(folder, schema)
    assert schema.names() == []


def test_input_files_are_read_in_place_and_preserved_on_overwrite(
    spark, schema, tmp_path
):
    folder = tables.write(tmp_path, viewers=[("given",)])
    open_schema_with_inputs(spark, folder, schema.name, ["viewers"])
    assert not data_files(schema.location)
    schema.save(
        "viewers", schema.table("viewers").withColumn("viewer_id", F.lit("saved"))
    )
    reopened = open_schema_with_inputs(spark, folder, schema.name, ["viewers"])
    assert_rows_equal(reopened.table("viewers").select("viewer_id"), [("saved",)])
    assert uri_to_path(InputFolder(spark, folder).path("viewers")).exists()
