"""Jobs that serve data and audit access across all recipients.

Share objects and grants are read from the corresponding input tables. A ``schema:NAME`` input
without those tables falls back to the objects and grants registered there by the sharing jobs.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.maintenance.layout import get_or_create_fact_table
from adloom.operators.corrections import Corrections, partition_growth
from adloom.operators.joins import union_by_name
from adloom.operators.star import STAR_TABLES, StarSchema, exposure_year
from adloom.session import (
    SMALL_TASKS,
    broadcast_if_small,
    run_concurrently,
    default_settings,
)
from adloom.sharing import audits, serving
from adloom.sharing.entitlements import SENSITIVE_COLUMNS, mask_hidden_columns
from adloom.sharing.registry import load_permissions
from adloom.sources.catalog import Schema
from adloom.sources.files import TableSource
from adloom.sources.loading import open_inputs, open_schema_with_inputs


def recipient_entitled_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve grants and overlapping slices into the fact rows each recipient may read."""
    entitled_df = _entitled_facts(open_inputs(spark, input_dir))
    return entitled_df.select(
        "recipient_name", "exposure_id", "campaign_id", "exposure_year"
    )


def recipient_column_permissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recipient's deduplicated fact rows with hidden columns masked."""
    inputs = open_inputs(spark, input_dir)
    star = StarSchema.of(inputs)
    deduplicated_df = star.placed_once("campaign_id", exposure_year())
    enriched_df = star.of_known_viewers(
        deduplicated_df, "age", "gender", "location", skewed=True
    )
    facts = enriched_df.join(broadcast_if_small(star.campaigns), "campaign_id")
    entitled_df = load_permissions(inputs).entitled_rows(facts, star.partitions())
    masked_df = mask_hidden_columns(entitled_df, SENSITIVE_COLUMNS)
    return masked_df.select(
        "recipient_name", "exposure_id", "campaign_id", *SENSITIVE_COLUMNS
    )


def recipient_filtered_read(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    start: datetime | None = datetime(2024, 3, 1),
    end: datetime | None = datetime(2024, 6, 1),
    where: str = "device_type = 'mobile'",
    columns: tuple[str, ...] = (
        "exposure_id",
        "campaign_id",
        "exposure_timestamp",
        "ad_format",
        "content",
    ),
) -> DataFrame:
    """Read fact rows with the given filter and projection, enforcing each recipient's permissions.

    Only the viewer profile and budget columns can be masked; other columns are always visible.
    """
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    get_or_create_fact_table(schema)
    permissions = load_permissions(open_inputs(spark, input_dir))
    read_filter = serving.ReadFilter(start, end, where)
    return serving.read_filtered_facts(
        schema, permissions, read_filter, columns, hideable=SENSITIVE_COLUMNS
    )


def recipient_campaign_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute campaign KPIs for each recipient using only the rows it may read."""
    inputs = open_inputs(spark, input_dir)
    return audits.compute_recipient_kpis(
        StarSchema.of(inputs), load_permissions(inputs)
    )


def recipient_download(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    gzip: bool = True,
) -> DataFrame:
    """Export each recipient's rows to CSV and JSON, then read the files back and summarize them.

    The maskable columns (viewer profile and budget) are not exported. Text output is many times
    larger than the source tables, so ``gzip`` compression is enabled by default.
    """
    schema = Schema.open(spark, schema_name)
    export_df = _entitled_facts(open_inputs(spark, input_dir)).select(
        "recipient_name",
        "exposure_id",
        "campaign_id",
        "ad_id",
        F.col("exposure_timestamp").alias("timestamp"),
        "device_type",
        "content",
    )
    formats = list(serving.DOWNLOAD_FORMATS)
    write_export = partial(
        serving.write_download, schema, export_df, gzip=gzip, few_files=False
    )
    with default_settings(spark, SMALL_TASKS):
        run_concurrently(spark, write_export, formats)
    content = F.col("content")
    return (
        union_by_name(
            serving.read_download(schema, fmt).withColumn("file_format", F.lit(fmt))
            for fmt in formats
        )
        .groupBy("recipient_name", "file_format")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(content.isNull()).alias("null_content"),
            F.count_if(content == "").alias("empty_content"),
            F.zeroifnull(F.sum(F.length(content))).alias("content_chars"),
            F.max("timestamp").alias("last_exposure"),
        )
    )


def share_file_manifest(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """List the data files containing each recipient's fact rows and whether it may fetch them."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    get_or_create_fact_table(schema)
    return serving.build_file_manifest(
        schema, load_permissions(open_inputs(spark, input_dir))
    )


def share_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the objects in each share with their row count, viewer count and time range."""
    inputs = open_inputs(spark, input_dir)
    return audits.build_share_inventory(inputs, load_permissions(inputs).objects)


def share_withdrawal(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each recipient's partitions affected by object removal and flag those still readable."""
    inputs = open_inputs(spark, input_dir)
    return audits.find_withdrawn_partitions(
        StarSchema.of(inputs).partition_sizes(), load_permissions(inputs)
    )


def share_overlap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of objects in the same share that expose overlapping fact rows."""
    inputs = open_inputs(spark, input_dir)
    partition_sizes = StarSchema.of(inputs).partition_sizes()
    return audits.find_overlapping_objects(
        partition_sizes, load_permissions(inputs).objects
    )


def viewer_disclosure_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the recipients that can read each viewer's exposures with ``viewer_id`` unmasked."""
    inputs = open_inputs(spark, input_dir)
    return audits.find_viewer_disclosures(
        StarSchema.of(inputs), load_permissions(inputs)
    )


def request_access_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit read requests against the objects and grants active at request time."""
    inputs = open_inputs(spark, input_dir)
    audit_df = audits.check_requests(
        inputs.table("share_requests"), load_permissions(inputs)
    )
    return audit_df.select("request_id", "outcome", "share_name", "grant_id")


def request_transfer_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the fact rows each request would transfer, given its slice, filters and version."""
    inputs = open_inputs(spark, input_dir)
    growth = partition_growth(StarSchema.of(inputs), Corrections.of(inputs))
    requests = inputs.table("share_requests")
    objects = load_permissions(inputs).objects
    transfer_sizes = audits.compute_transfer_sizes(requests, objects, growth)
    return transfer_sizes.filter(F.col("row_count").isNotNull()).select(
        "request_id", "row_count"
    )


def share_usage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate requests, denials, time travel reads and rows served by recipient and share."""
    inputs = open_inputs(spark, input_dir)
    growth = partition_growth(StarSchema.of(inputs), Corrections.of(inputs))
    return audits.summarize_share_usage(
        inputs.table("share_requests"), load_permissions(inputs), growth
    )


def _entitled_facts(inputs: TableSource) -> DataFrame:
    star = StarSchema.of(inputs)
    return load_permissions(inputs).entitled_rows(
        star.facts(exposure_year()), star.partitions()
    )
