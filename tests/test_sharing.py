"""Tests for recipient access control and partition pruning on shared tables."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from adloom.errors import AccessDenied, DataCheckFailed
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, exposure_year
from adloom.plans import recipients, recipients_sql, shares, shares_sql
from adloom.session import create_literal_df
from adloom.sharing import serving
from adloom.sharing.entitlements import WHOLE_SCHEMA
from adloom.sharing.registry import Recipient, Registry, SharedObject, must_be_refused
from adloom.sources.catalog import Schema
from adloom.sources.keyed import VersionedTable
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    run_duckdb_query,
    uri_to_path,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.sessions import reopen_schema
from tests.tables import EDGE_CASE_STRINGS, NEW_YEAR, NEW_YEARS_EVE, make_small_star

EXPOSURES = [
    ("2023", "A1", "V20", NEW_YEARS_EVE),
    ("2024", "A1", "V40", NEW_YEAR),
    ("untimed", "A1", "V60", None),
    ("other campaign", "A2", "V20", NEW_YEAR),
]


@pytest.fixture
def registry(spark, schema):
    schema.save(
        FACT_TABLE,
        make_small_star(spark, EXPOSURES).facts(exposure_year()),
        FACT_PARTITIONS,
    )
    return Registry(schema)


def ids(df):
    return {row.exposure_id for row in df.collect()}


def corrupt_files_outside(schema, partition_path):
    """Corrupt every data file outside the given partition so that reading any of them fails."""
    for path in data_files(schema.location):
        if partition_path not in path.as_posix():
            path.write_bytes(b"not parquet")


def test_year_patterns_match_full_year_and_exclude_nulls(registry):
    expected_by_pattern = {
        None: {"2023", "2024", "untimed"},
        "2024": {"2024"},
        "202_": {"2023", "2024"},
        "%3": {"2023"},
        "%": {"2023", "2024"},
        "202": set(),
        "20.4": set(),
        "2024\\": set(),
    }
    for index, (pattern, expected) in enumerate(expected_by_pattern.items()):
        recipient = registry.offer(
            "s", "ann", SharedObject(FACT_TABLE, f"t{index}", "C1", pattern)
        )
        assert ids(recipient.read("s", f"T{index}")) == expected


def test_slice_is_zero_copy_and_prunes_partitions(schema, registry):
    files_before = data_files(schema.location)
    recipient = registry.offer(
        "s", "ann", SharedObject(FACT_TABLE, "slice", "C1", "2024")
    )
    assert data_files(schema.location) == files_before
    corrupt_files_outside(schema, "campaign_id=C1/exposure_year=2024")
    assert ids(recipient.read("s", "slice")) == {"2024"}
    assert "StartsWith" not in get_physical_plan(recipient.read("s", "slice"))


def test_unpartitioned_table_can_be_sliced(spark, schema):
    schema.save(FACT_TABLE, make_small_star(spark, EXPOSURES).facts())
    recipient = Registry(schema).offer(
        "s", "ann", SharedObject(FACT_TABLE, "slice", "C1", "2024")
    )
    assert ids(recipient.read("s", "slice")) == {"2024"}


def test_access_requires_shared_object_and_grant(registry):
    ann = registry.offer("s", "ann", SharedObject(FACT_TABLE, "slice", "C2"))

    def assert_access_denied(recipient, name="slice"):
        with pytest.raises(AccessDenied):
            recipient.read("s", name)

    assert_access_denied(ann, FACT_TABLE)
    assert_access_denied(Recipient(registry, "Ann"))
    registry.revoke("s", "ann")
    assert_access_denied(ann)
    registry.grant("s", "ann")
    assert ids(ann.read("s", "slice")) == {"other campaign"}
    with pytest.raises(DataCheckFailed), must_be_refused():
        ann.read("s", "slice")
    registry.remove("s", "slice")
    assert_access_denied(ann)


def test_shares_persist_across_runs_and_offer_is_idempotent(
    schema, registry, monkeypatch
):
    registry.create_share("s", comment="one campaign", owner="analytics")
    for _ in range(2):
        registry.offer("s", "ann", SharedObject(FACT_TABLE, "slice", "C2"))
    reopened = Registry(reopen_schema(schema, monkeypatch))
    assert_rows_equal(reopened.shares(), [(1, "s", "one campaign", "analytics")])
    assert (
        reopened.permissions().objects.count()
        == reopened.permissions().grants.count()
        == 1
    )
    assert ids(Recipient(reopened, "ann").read("s", "slice")) == {"other campaign"}


def test_rejected_add_leaves_share_unchanged(spark, schema, registry):
    schema.save("viewers", make_small_star(spark).viewers)
    registry.offer("s", "ann", SharedObject("viewers"))
    invalid_objects = {
        "no table": SharedObject("nothing"),
        "sliced by campaign": SharedObject("viewers", "some", campaign_id="C1"),
        "sliced by year": SharedObject("viewers", "some", year_like="2024"),
        "to hide": SharedObject("viewers", "some", hidden_columns=("AGE",)),
        "another object": SharedObject(FACT_TABLE, "viewers"),
    }
    for message, invalid_object in invalid_objects.items():
        with pytest.raises(ValueError, match=message):
            registry.add("s", SharedObject(FACT_TABLE), invalid_object)
    with pytest.raises(ValueError, match="no share named"):
        registry.grant("other", "ann")
    assert list(registry.contents("s")) == ["viewers"]


def test_shared_schema_includes_new_tables_but_not_internal_tables_or_other_schemas(
    spark, schema
):
    recipient = Registry(schema).offer("s", "ann", SharedObject(WHOLE_SCHEMA))
    assert recipient.objects("s") == {}
    VersionedTable(schema, "viewers").start(
        make_small_star(spark).viewers, ["viewer_id"]
    )
    Schema.open(spark).save("ads", make_small_star(spark).ads)
    assert list(recipient.objects("s")) == ["viewers"]
    with pytest.raises(AccessDenied):
        recipient.read("s", "viewers__base")


def test_time_travel_requires_history_and_applies_slice_filter(spark, schema):
    ddl = "exposure_id string, campaign_id string"
    table = VersionedTable(schema, FACT_TABLE)
    table.start(
        create_literal_df(spark, [("moves", "C1"), ("outside", "C2")], ddl),
        ["exposure_id"],
    )
    table.commit(
        create_literal_df(spark, [("moves", "C2", False)], f"{ddl}, deleted boolean"), 1
    )
    with_history = SharedObject(FACT_TABLE, "past", "C1", with_history=True)
    recipient = Registry(schema).offer(
        "s", "ann", with_history, SharedObject(FACT_TABLE, "now", "C1")
    )
    assert ids(recipient.read("s", "past", version=0)) == {"moves"}
    assert ids(recipient.read("s", "past")) == set()
    with pytest.raises(AccessDenied, match="without history"):
        recipient.read("s", "now", version=0)


def test_hidden_columns_are_masked_in_reads_and_filters(schema, registry):
    hidden = ("age", "advertiser")
    ann = registry.offer(
        "s", "ann", SharedObject(FACT_TABLE, "slice", "C2", hidden_columns=hidden)
    )
    registry.offer("t", "bob", SharedObject(FACT_TABLE, "slice", "C2"))
    assert_rows_equal(
        ann.read("s", "slice").select("viewer_id", *hidden), [("V20", None, None)]
    )

    def read_with_filter(predicate):
        read_filter = serving.ReadFilter(where=predicate)
        return serving.read_filtered_facts(
            schema, registry.permissions(), read_filter, hidden
        )

    assert_rows_equal(
        read_with_filter("true"), [("ann", None, None), ("bob", 20, "Acme")]
    )
    assert_rows_equal(read_with_filter("age = 20"), [("bob", 20, "Acme")])


def test_filtered_read_prunes_partitions_by_filter_and_permissions(schema, registry):
    registry.offer("s", "ann", SharedObject(FACT_TABLE, "slice", "C1"))
    corrupt_files_outside(schema, "campaign_id=C1/exposure_year=2023")
    read_filter = serving.ReadFilter(NEW_YEARS_EVE, NEW_YEAR)
    result_df = serving.read_filtered_facts(
        schema, registry.permissions(), read_filter, ["exposure_id"]
    )
    assert_rows_equal(result_df, [("ann", "2023")])


def test_manifest_files_contain_exactly_the_entitled_rows(spark, odd_dir):
    fetched_rows = []
    for entry in recipients.share_file_manifest(spark, odd_dir).collect():
        path = uri_to_path(entry.file_path)
        exposure_ids = (
            pq.ParquetFile(path).read(["exposure_id"])["exposure_id"].to_pylist()
        )
        assert (entry.row_count, entry.file_size) == (
            len(exposure_ids),
            path.stat().st_size,
        )
        assert entry.fetchable == (not entry.withheld_columns)
        partition = entry.campaign_id, entry.exposure_year
        fetched_rows += [
            (entry.recipient_name, exposure_id, *partition)
            for exposure_id in exposure_ids
        ]
    assert_rows_equal(
        run_duckdb_query(odd_dir, recipients_sql.RECIPIENT_ENTITLED_ROWS), fetched_rows
    )


def test_files_with_superseded_or_unauthorized_rows_are_not_fetchable(spark, schema):
    facts_df = make_small_star(spark, EXPOSURES).facts(exposure_year())
    table = VersionedTable(schema, FACT_TABLE)
    table.start(facts_df, ["exposure_id"], FACT_PARTITIONS)
    updates_df = facts_df.filter("exposure_year = 2024").selectExpr(
        "*", "false AS deleted"
    )
    table.commit(updates_df.coalesce(1), 1)
    registry = Registry(schema)
    registry.offer("s", "ann", SharedObject(FACT_TABLE, "slice", "C1", "%"))
    manifest_df = serving.build_file_manifest(schema, registry.permissions())
    result_df = manifest_df.select("exposure_year", "row_count", "fetchable")
    assert_rows_equal(result_df, [(2023, 1, True), (2024, 1, False)])


def test_manifest_is_empty_for_empty_fact_table(spark, empty_dir):
    assert recipients.share_file_manifest(spark, empty_dir).collect() == []


@pytest.mark.parametrize("file_format", serving.DOWNLOAD_FORMATS)
def test_download_overwrites_previous_output_and_is_readable_without_spark(
    spark, schema, file_format
):
    ddl = "recipient_name string, number bigint, content string"
    rows = [("ann", number, text) for number, text in enumerate(EDGE_CASE_STRINGS)]
    serving.write_download(
        schema, create_literal_df(spark, [("bob", 0, "earlier")], ddl), file_format
    )
    download_uri = serving.write_download(
        schema, create_literal_df(spark, rows, ddl), file_format
    )
    assert_rows_equal(serving.read_download(schema, file_format), rows)

    (path,) = uri_to_path(schema.location).rglob(f"part-*.{file_format}")
    assert path.parent == uri_to_path(download_uri) / "recipient_name=ann"
    with path.open(newline="", encoding="utf-8") as file:
        records = list(
            csv.DictReader(file) if file_format == "csv" else map(json.loads, file)
        )
    assert list(records[0]) == ["number", "content"]
    actual = {int(record["number"]): record["content"] or "" for record in records}
    assert actual == {number: text or "" for _, number, text in rows}


def test_share_setup_is_idempotent(spark, schema, odd_dir):
    shares.share_setup(spark, odd_dir, schema_name=schema.name)
    objects = collect_sorted_rows(Registry(schema).permissions().objects)
    rerun_df = shares.share_setup(spark, odd_dir, schema_name=schema.name)
    assert_matches_sql(rerun_df, odd_dir, shares_sql.SHARE_SETUP)
    assert_rows_equal(Registry(schema).permissions().objects, objects)


def test_audits_reflect_share_edits_in_source_schema(spark, schema, odd_dir):
    def edit_share(**kwargs):
        return shares.share_edit(spark, odd_dir, schema_name=schema.name, **kwargs)

    edit_share(action="remove", name="viewers")
    files_before = data_files(schema.location)
    schema_source = f"schema:{schema.name}"
    edit_share(action="add", name="all_ads", table="ads")
    objects_df = edit_share(action="revoke", share="partner", name="recipient_partner")
    granted_df = objects_df.filter("size(recipients) > 0").select("object_name")
    open_share_objects = [
        ("all_ads",),
        ("campaign_kpis",),
        ("campaign_raw_camp032_2024",),
    ]
    assert_rows_equal(granted_df, open_share_objects)
    inventory_df = recipients.share_inventory(spark, schema_source).filter(
        "share_name = 'open'"
    )
    assert_rows_equal(inventory_df.select("object_name"), open_share_objects)
    entitled_df = recipients.recipient_entitled_rows(spark, schema_source)
    slice_ids = run_duckdb_query(odd_dir, shares_sql.SHARE_CAMPAIGN_YEAR_SLICE)[
        "exposure_id"
    ].to_pylist()
    assert_rows_equal(
        entitled_df,
        [("recipient_open", exposure_id, "CAMP032", 2024) for exposure_id in slice_ids],
    )
    assert data_files(schema.location) == files_before


def test_share_change_replay_is_idempotent(spark, schema, odd_dir):
    shares.share_change_replay(spark, odd_dir, schema_name=schema.name)
    files = data_files(schema.location)
    objects = collect_sorted_rows(Registry(schema).permissions().objects)
    rerun_df = shares.share_change_replay(spark, odd_dir, schema_name=schema.name)
    assert_matches_sql(rerun_df, odd_dir, shares_sql.SHARE_CHANGE_REPLAY)
    assert_rows_equal(Registry(schema).permissions().objects, objects)
    assert data_files(schema.location) == files
