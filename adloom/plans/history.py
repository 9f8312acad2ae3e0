"""Jobs that apply corrections to exposures, and read or compare the resulting versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.errors import VersionUnavailable
from adloom.maintenance import merges
from adloom.maintenance.kpi_refresh import refresh_kpis
from adloom.operators import corrections
from adloom.operators.corrections import Corrections
from adloom.operators.joins import union_by_name
from adloom.operators.kpis import TOTAL_COLUMNS, campaign_kpis
from adloom.operators.snapshots import diff_snapshots
from adloom.operators.star import StarSchema
from adloom.session import create_literal_df
from adloom.sources.catalog import Schema
from adloom.sources.loading import open_inputs, read_saved_or_input


def exposures_merge(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Merge the change log into the saved exposures, one commit at a time."""
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    change_log = Corrections(
        read_saved_or_input(schema, inputs, "exposures"),
        inputs.table("exposure_changes"),
    )
    table = merges.merge_exposures(schema, change_log)
    return table.read().withColumnRenamed("timestamp", "exposure_timestamp")


def raw_as_of_version(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    version: int = 4,
) -> DataFrame:
    """Publish every version of the fact table, then read the snapshot as of ``version``."""
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    history = merges.publish_fact_versions(
        schema, StarSchema.of(inputs), Corrections.of(inputs)
    )
    return history.read(version)


def kpis_as_of_time(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    moment: datetime = datetime(2024, 9, 16, 2),
) -> DataFrame:
    """Compute point-in-time campaign KPIs from the exposure snapshot as of ``moment``."""
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    history = merges.publish_exposure_versions(schema, Corrections.of(inputs))
    version = history.version_at(moment)
    kpis = campaign_kpis(StarSchema.of(inputs).over(history.read(version)))
    return kpis.select(
        "campaign_id", _version_column(version, "as_of_version"), *TOTAL_COLUMNS
    )


def raw_changes_between(
    spark: SparkSession, input_dir: str, *, start_version: int = 2, end_version: int = 6
) -> DataFrame:
    """List the net inserts, updates and deletes between two versions of the fact table."""
    inputs = open_inputs(spark, input_dir)
    return corrections.fact_changes(
        StarSchema.of(inputs), Corrections.of(inputs), start_version, end_version
    )


def kpis_restatement(
    spark: SparkSession, input_dir: str, *, start_version: int = 2, end_version: int = 6
) -> DataFrame:
    """List the campaigns whose KPIs differ between two versions, with old and new values."""
    inputs = open_inputs(spark, input_dir)
    star = StarSchema.of(inputs)
    change_log = Corrections.of(inputs)
    old_kpis, new_kpis = (
        campaign_kpis(star.over(change_log.version(version))).select(
            "campaign_id", *TOTAL_COLUMNS
        )
        for version in (start_version, end_version)
    )
    metric_columns = (
        F.col(side)[metric].alias(f"{side}_{metric}")
        for metric in TOTAL_COLUMNS
        for side in ("old", "new")
    )
    changes = diff_snapshots(old_kpis, new_kpis, ["campaign_id"])
    return changes.select(
        "campaign_id", "change_kind", "changed_columns", *metric_columns
    )


def slice_change_feed(
    spark: SparkSession, input_dir: str, *, campaign_id: str = "CAMP032"
) -> DataFrame:
    """Build a single-campaign change feed that exposes no other campaign's data to recipients."""
    inputs = open_inputs(spark, input_dir)
    return corrections.campaign_feed(
        StarSchema.of(inputs), Corrections.of(inputs), campaign_id
    )


def version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the row count and net changes for each version of the exposures table."""
    return corrections.version_history(Corrections.of(open_inputs(spark, input_dir)))


def kpis_incremental_refresh(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Refresh saved KPIs only for campaigns affected by each commit, and return all versions."""
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    table = refresh_kpis(schema, StarSchema.of(inputs), Corrections.of(inputs))
    return union_by_name(
        table.read(version).select(
            _version_column(version, "commit_version"), "campaign_id", *TOTAL_COLUMNS
        )
        for version in table.versions()
    )


def history_expiry(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    keep: int = 3,
) -> DataFrame:
    """Publish all exposure versions, retain the latest ``keep``, and report which are readable."""
    change_log = Corrections.of(open_inputs(spark, input_dir))
    history = merges.publish_exposure_versions(
        Schema.open(spark, schema_name), change_log
    )
    history.expire(keep)
    version_stats, unavailable_versions = [], []
    for version in [*history.expired_versions(), *history.versions()]:
        try:
            snapshot = history.read(version)
        except VersionUnavailable:
            unavailable_versions.append((version, False))
            continue
        version_stats.append(
            snapshot.agg(
                _version_column(version, "commit_version"),
                F.lit(True).alias("readable"),
                F.count("*").alias("row_count"),
                F.count_distinct("viewer_id").alias("viewers"),
            )
        )
    return union_by_name(
        [
            *version_stats,
            create_literal_df(
                spark, unavailable_versions, "commit_version bigint, readable boolean"
            ),
        ]
    )


def _version_column(version: int, name: str) -> Column:
    return F.lit(version).cast("bigint").alias(name)
