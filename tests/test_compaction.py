"""Tests that compaction writes each large file in a dedicated task, without a shuffle."""

import pytest

from adloom.maintenance import compaction
from tests.compare import assert_rows_equal, data_files, collect_sorted_rows
from tests.sessions import recorded_writes


@pytest.mark.parametrize("scans", [2, 3])
def test_shuffles_only_files_without_dedicated_scan(spark, schema, monkeypatch, scans):
    monkeypatch.setattr(compaction, "_OWN_SCAN_BYTES", 1)
    monkeypatch.setattr(compaction, "_MOST_SCANS", scans)
    df = spark.range(30).selectExpr(
        "id % 15 AS n", "array('a %/b', '', NULL)[id % 3] AS part"
    )
    for version in (1, 2):
        schema.append("numbers", df, version, ["part"])
    with recorded_writes() as plans:
        assert compaction.compact(schema, "numbers") == 3
    assert ("Exchange hashpartitioning" in plans[0]) == (scans < 3)
    assert_rows_equal(schema.table("numbers"), collect_sorted_rows(df) * 2)
    assert_rows_equal(schema.table("numbers", 1), collect_sorted_rows(df))
    files = data_files(schema.definition("numbers").storage.location)
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(files) == len(task_ids) == 3
