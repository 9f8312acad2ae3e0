"""Jobs that build, partition, compact and publish the exposure-level fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.maintenance import layout
from adloom.maintenance.compaction import compact, list_data_files
from adloom.maintenance.releases import ReleaseManager
from adloom.operators.joins import join_null_safe
from adloom.operators.kpis import KPI_TABLE, TOTAL_COLUMNS
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, STAR_TABLES, StarSchema
from adloom.session import checkpoint
from adloom.sources.catalog import Schema
from adloom.sources.definitions import BATCH_COLUMN
from adloom.sources.loading import open_inputs, open_schema_with_inputs


def campaign_raw_build(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Build and save the fact table by joining exposures to viewers, ads and campaigns."""
    return layout.build_facts(
        open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    )


def campaign_raw_repartition(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Save the fact table, repartition it by campaign and year, and return partition statistics."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    layout.build_facts(schema)
    return (
        layout.partition_facts(schema)
        .groupBy(*FACT_PARTITIONS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("viewer_id").alias("viewers"),
            F.min("exposure_timestamp").alias("first_exposure"),
            F.max("exposure_timestamp").alias("last_exposure"),
        )
    )


def raw_late_arrival_append(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Append exposures to the fact table by arrival month, and count late-arriving rows.

    Each monthly batch is replayed to simulate a retry and must not be appended again.
    """
    schema = Schema.open(spark, schema_name)
    star = StarSchema.of(open_inputs(spark, input_dir))
    loader = layout.MonthlyLoader(schema, star)
    loader.append_all()
    _check_append_idempotent(loader)
    is_late = F.col("exposure_timestamp").cast("date") < F.col("batch_month")
    return (
        schema.table(FACT_TABLE)
        .groupBy("batch_month", "exposure_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.count_if(is_late).alias("late_rows"),
        )
    )


def campaign_raw_compaction(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    target_mib: float = 128,
) -> DataFrame:
    """Compact small files left by appends to the fact table, and return partition statistics.

    If the table is loaded monthly or does not exist, pending monthly batches are appended first,
    then replayed after compaction to verify idempotency. Otherwise, the table is only compacted.
    """
    schema = Schema.open(spark, schema_name)
    star = StarSchema.of(open_inputs(spark, input_dir))
    is_monthly = (
        not schema.exists(FACT_TABLE)
        or "batch_month" in schema.table(FACT_TABLE).columns
    )
    if is_monthly:
        loader = layout.MonthlyLoader(schema, star)
        loader.append_all()
    files_by_partition = list_data_files(schema, FACT_TABLE).groupBy(*FACT_PARTITIONS)
    stats_before = checkpoint(
        files_by_partition.agg(F.count("*").alias("files_before"))
    )
    compact(schema, FACT_TABLE, int(target_mib * 2**20))
    if is_monthly:
        _check_append_idempotent(loader)
    stats_after = (
        schema.files(FACT_TABLE, BATCH_COLUMN, "_metadata.file_path")
        .groupBy(*FACT_PARTITIONS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("exposure_id").alias("distinct_exposures"),
            F.count_distinct("batch_month" if is_monthly else BATCH_COLUMN).alias(
                "batches"
            ),
            F.zeroifnull(F.sum(F.length("content"))).alias("content_chars"),
            F.max("exposure_timestamp").alias("last_exposure"),
            F.count_distinct("file_path").alias("files_after"),
        )
    )
    stats_columns = stats_after.drop("files_after").columns
    joined = join_null_safe(stats_after, stats_before, FACT_PARTITIONS)
    return joined.select(*stats_columns, "files_before", "files_after")


def load_to_share_restart(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    rehearse_restart: bool = True,
) -> DataFrame:
    """Load, build and publish a release, and reconcile its fact rows with its KPIs.

    If ``rehearse_restart`` is set, stop after building the fact table, verify that the incomplete
    release is not visible to readers, and restart. A previously interrupted run is always resumed.
    """
    inputs = open_inputs(spark, input_dir)
    schema = Schema.open(spark, schema_name)
    releases = ReleaseManager(schema)
    if rehearse_restart and not releases.is_taking_over():
        visible_before = releases.visible()
        releases.run(inputs, stop_after="facts")
        if releases.visible() != visible_before:
            raise DataCheckFailed("readers can see a release that was not finished")
    releases.run(inputs)
    facts = schema.table(FACT_TABLE)
    row_counts = facts.groupBy("campaign_id").agg(F.count("*").alias("raw_rows"))
    version = F.lit(releases.newest()).cast("bigint").alias("published_version")
    return row_counts.join(schema.table(KPI_TABLE), "campaign_id", "full").select(
        "campaign_id", version, "raw_rows", *TOTAL_COLUMNS
    )


def _check_append_idempotent(loader: layout.MonthlyLoader) -> None:
    if duplicate_batch_count := loader.append_all():
        raise DataCheckFailed(
            f"{duplicate_batch_count} monthly batches were appended twice"
        )
