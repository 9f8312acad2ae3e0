"""Tests for idempotency and crash recovery of jobs that modify persisted tables."""

import re
from datetime import datetime

import pytest

from adloom.errors import HistoryWouldBeLost
from adloom.maintenance import cleaning, layout
from adloom.maintenance.releases import RELEASED_TABLES, ReleaseManager
from adloom.operators.kpis import KPI_TABLE
from adloom.operators.star import FACT_TABLE, STAR_TABLES, StarSchema, exposure_year
from adloom.plans import JOBS, facts, facts_sql
from adloom.sharing.registry import Registry, SharedObject
from adloom.sources.files import InputFolder
from adloom.sources.keyed import read_version
from adloom.sources.loading import open_schema_with_inputs
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    collect_sorted_rows,
)
from tests.sessions import with_scan_counter, crash_before_publishing
from tests.tables import NEW_YEAR, NEW_YEARS_EVE, make_small_star


@pytest.mark.parametrize(
    ("build", "partition", "folder"),
    [
        (
            layout.build_facts,
            layout.partition_facts,
            "/campaign_id=CAMP032/exposure_year=2024",
        ),
        (layout.build_kpis, layout.partition_kpis, "/campaign_id=CAMP032"),
    ],
    ids=["facts", "kpis"],
)
def test_repartitioning_twice_preserves_all_rows(
    spark, odd_dir, build, partition, folder
):
    schema = open_schema_with_inputs(spark, odd_dir, None, STAR_TABLES)
    original_df = build(schema)
    expected_dtypes = original_df.dtypes
    expected_rows = collect_sorted_rows(original_df)
    partition(schema)
    rewritten_df = partition(schema).drop("exposure_year")
    assert rewritten_df.dtypes == expected_dtypes
    assert_rows_equal(rewritten_df, expected_rows)
    assert any(
        path.parent.as_posix().endswith(folder) for path in data_files(schema.location)
    )


def test_late_row_is_appended_to_event_year_partition_without_rewriting_files(
    spark, schema
):
    exposures = [
        ("prompt", "A1", "V20", NEW_YEARS_EVE, None, None, NEW_YEARS_EVE),
        ("late", "A1", "V20", NEW_YEARS_EVE, None, None, NEW_YEAR),
    ]
    loader = layout.MonthlyLoader(schema, make_small_star(spark, exposures))
    december, january = loader.months()
    assert loader.append(december)
    files_before = data_files(schema.location)
    assert loader.append(january) and not loader.append(december)
    assert files_before < data_files(schema.location)
    saved_df = schema.table(FACT_TABLE).select("exposure_id", "exposure_year")
    assert_rows_equal(saved_df, [("prompt", 2023), ("late", 2023)])


def test_reloading_partial_month_appends_only_new_rows(spark, schema):
    exposures = [
        (f"E{n}", "A1", "V20", None, None, None, datetime(2024, 1, n)) for n in (1, 9)
    ]
    for received in (exposures[:1], exposures):
        loader = layout.MonthlyLoader(schema, make_small_star(spark, received))
        assert loader.append(NEW_YEAR.date())
    assert_rows_equal(
        schema.table(FACT_TABLE).select("exposure_id"), [("E1",), ("E9",)]
    )


def test_late_arriving_file_is_loaded_with_duplicates_preserved(spark, schema):
    earlier_row, later_row = (
        (f"E{n}", "A1", "V20", None, None, None, datetime(2024, 1, n)) for n in (1, 9)
    )
    for received in ([later_row], [earlier_row, earlier_row, later_row, later_row]):
        assert (
            layout.MonthlyLoader(schema, make_small_star(spark, received)).append_all()
            == 1
        )
    assert_rows_equal(
        schema.table(FACT_TABLE).select("exposure_id"), [("E1",), ("E9",)] * 2
    )


def test_monthly_loader_rejects_table_built_by_full_load(spark, schema):
    star = make_small_star(spark, [("E1", "A1", "V20", None, None, None, NEW_YEAR)])
    schema.save(FACT_TABLE, star.facts())
    with pytest.raises(ValueError, match="filled in another way"):
        layout.MonthlyLoader(schema, star)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_monthly_loads_scan_input_at_most_three_times_and_can_be_compacted(
    request, spark, schema, tables
):
    input_dir = request.getfixturevalue(f"{tables}_dir")
    if tables == "odd":
        star = StarSchema.of(InputFolder(spark, input_dir))
        exposures_df, get_scan_count = with_scan_counter(star.exposures)
        assert layout.MonthlyLoader(schema, star.over(exposures_df)).append_all() > 5
        assert get_scan_count() <= 3
    report_df = facts.campaign_raw_compaction(spark, input_dir, schema_name=schema.name)
    metrics_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(metrics_df, input_dir, facts_sql.MONTHLY_PARTITIONS)
    assert report_df.filter("files_before < batches OR files_after <> 1").isEmpty()


def test_crashed_release_stays_unpublished_and_resumes_without_rebuilding_completed_tables(
    spark, schema, odd_dir
):
    with crash_before_publishing(f"{KPI_TABLE}__release1", version=1):
        ReleaseManager(schema).run(InputFolder(spark, odd_dir))
    assert ReleaseManager(schema).newest() is None and schema.names() == []
    files_before = data_files(schema.location)
    result_df = facts.load_to_share_restart(
        spark, odd_dir, schema_name=schema.name, rehearse_restart=False
    )
    assert_matches_sql(result_df, odd_dir, facts_sql.LOAD_TO_SHARE_RESTART)
    changed_files = data_files(schema.location) ^ files_before
    changed_tables = {
        re.search(r"(\w+)__files", str(path))[1] for path in changed_files
    }
    assert changed_tables == {f"{KPI_TABLE}__release1", "schema__releases"}


def test_share_serves_next_release_after_crash_recovery(
    spark, schema, empty_dir, odd_dir
):
    releases = ReleaseManager(schema)
    releases.run(InputFolder(spark, empty_dir))
    recipient = Registry(schema).offer("s", "ann", SharedObject(FACT_TABLE))
    releases.run(InputFolder(spark, odd_dir), stop_after="kpis")
    assert recipient.read("s", FACT_TABLE).isEmpty()
    with crash_before_publishing(FACT_TABLE, version=2):
        releases.run(InputFolder(spark, odd_dir))
    releases.run(InputFolder(spark, odd_dir))
    assert releases.visible() == dict.fromkeys(RELEASED_TABLES, 2)
    shared_df = recipient.read("s", FACT_TABLE).drop("exposure_year")
    assert_matches_sql(shared_df, odd_dir, facts_sql.CAMPAIGN_RAW_BUILD)


def test_sharing_and_reporting_do_not_modify_saved_tables_or_versions(
    spark, schema, odd_dir
):
    def run_jobs(*job_names):
        for job_name in job_names:
            assert JOBS[job_name](spark, odd_dir, schema_name=schema.name).collect()

    def capture_state():
        versions = [
            collect_sorted_rows(read_version(schema, FACT_TABLE, version))
            for version in (0, 4, 8)
        ]
        fact_files = {
            path for path in data_files(schema.location) if FACT_TABLE in str(path)
        }
        return versions, fact_files, collect_sorted_rows(schema.table("exposures"))

    run_jobs("load_ad_tables", "raw_as_of_version")
    state_before = capture_state()
    run_jobs("share_campaign_slice", "share_campaign_year_slice", "share_setup")
    run_jobs("recipient_filtered_read", "share_file_manifest", "kpis_as_of_time")
    with pytest.raises(HistoryWouldBeLost):
        run_jobs("campaign_raw_build")
    assert capture_state() == state_before


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, schema, odd_dir):
    star = StarSchema.of(InputFolder(spark, odd_dir))
    quarantined_df = cleaning.quarantine_invalid_exposures(schema, star).drop("reasons")
    accepted_df = schema.table(cleaning.ACCEPTED_TABLE)
    assert_rows_equal(
        accepted_df.union(quarantined_df), collect_sorted_rows(star.exposures)
    )
    assert star.over(accepted_df).facts().count() == accepted_df.count()
