"""Helpers for temporarily overriding Spark config and simulating failures and restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from adloom.sources import folders
from adloom.sources.catalog import Schema
from tests.compare import get_physical_plan


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config values within the block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_before_publishing(table: str, version: int) -> Iterator[None]:
    """Inject a crash between writing and publishing a version, and expect the block to raise."""
    original_publish = Schema._publish

    def publish_or_crash(schema, name, definition):
        if (name, definition.version) == (table, version):
            raise RuntimeError("simulated crash")
        original_publish(schema, name, definition)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Schema, "_publish", publish_or_crash)
        with pytest.raises(Exception, match="simulated crash"):
            yield


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written to partitioned tables within the block."""
    original_insert, plans = Schema._insert, []

    def record_and_insert(schema, storage, df):
        if storage.partition_by:
            plans.append(get_physical_plan(df))
        original_insert(schema, storage, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Schema, "_insert", record_and_insert)
        yield plans


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def lose_shuffle_output(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all of the local executor's shuffle output."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def reopen_schema(schema: Schema, monkeypatch: pytest.MonkeyPatch) -> Schema:
    """Reopen the schema's location as a new run would, with no catalog entries or owned folders."""
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    return Schema(schema.spark, f"reopened_{uuid.uuid4().hex[:12]}", schema.location)
