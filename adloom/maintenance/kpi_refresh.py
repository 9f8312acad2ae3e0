"""Incrementally refresh the KPI table from corrections, avoiding a full recompute.

Exposure counts and age sums are additive, so each commit is applied as a delta. Distinct viewer
counts also need the exposure count per campaign and viewer: a viewer is counted while it is
positive. Those counts are saved once, and a refresh reads only the affected keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.maintenance.merges import all_versions, unpublished
from adloom.operators.corrections import Corrections
from adloom.operators.joins import union_by_name
from adloom.operators.kpis import (
    KPI_TABLE,
    TOTAL_COLUMNS,
    age_sums,
    mean_age,
    with_budget,
)
from adloom.operators.ordered import CUMULATIVE_FRAME
from adloom.operators.star import StarSchema
from adloom.session import checkpoint
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.keyed import DELETED_COLUMN, VersionedTable

_AUDIENCE_TABLE = f"{KPI_TABLE}{INTERNAL_SEPARATOR}audience"
_AUDIENCE_KEYS = ["campaign_id", "viewer_id"]
_SUM_COLUMNS = ("total_viewers", "total_exposures", "age_sum", "aged_exposures")


def refresh_kpis(
    schema: Schema, star: StarSchema, corrections: Corrections
) -> VersionedTable:
    """Build the KPI table if it is missing, then apply all pending commits."""
    table = VersionedTable(schema, KPI_TABLE)
    versions = all_versions(corrections)
    base_version = min(versions)
    if not table.exists():
        viewer_counts = star.over(corrections.version(base_version)).per_viewer(
            "campaign_id", profile=("age",)
        )
        audience = schema.save(_AUDIENCE_TABLE, viewer_counts).withColumn(
            "viewers", F.lit(1)
        )
        kpis = _finalize_kpis(_aggregate_audience(audience, star))
        table.start(
            kpis,
            ["campaign_id"],
            version=base_version,
            committed_at=versions[base_version],
        )
    pending_versions = unpublished(table, versions)
    commit_version = F.col("commit_version")
    if pending_versions:
        signed_rows = corrections.signed_rows().filter(commit_version > base_version)
        deltas = _compute_deltas(
            schema.table(_AUDIENCE_TABLE), signed_rows, star
        ).filter(commit_version >= pending_versions[0])
        upserts = checkpoint(_apply_deltas(table.read(), deltas))
        for version in pending_versions:
            table.commit(
                upserts.filter(commit_version == version), version, versions[version]
            )
    return table


def _compute_deltas(
    audience: DataFrame, signed_rows: DataFrame, star: StarSchema
) -> DataFrame:
    """Compute the change in each affected campaign's totals for every commit."""
    exposure_deltas = (
        star.over(signed_rows)
        .placed()
        .groupBy(*_AUDIENCE_KEYS, "commit_version")
        .agg(F.sum("sign").alias("exposures"))
    )
    exposure_deltas = checkpoint(star.of_known_viewers(exposure_deltas, "age"))
    cumulative_window = (
        Window.partitionBy(*_AUDIENCE_KEYS)
        .orderBy("commit_version")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    running_total = F.sum("exposures").over(cumulative_window)
    viewer_delta = (running_total > 0).cast("int") - (
        running_total - F.col("exposures") > 0
    ).cast("int")
    audience_deltas = (
        union_by_name(
            [
                audience.join(exposure_deltas, _AUDIENCE_KEYS, "left_semi"),
                exposure_deltas,
            ]
        )
        .withColumn("viewers", viewer_delta)
        .filter(F.col("commit_version").isNotNull())
    )
    return _aggregate_audience(audience_deltas, star, "commit_version")


def _aggregate_audience(
    audience: DataFrame, star: StarSchema, *group_cols: str
) -> DataFrame:
    totals = audience.groupBy("campaign_id", *group_cols).agg(
        F.sum("viewers").alias("total_viewers"),
        F.sum("exposures").alias("total_exposures"),
        *age_sums("exposures"),
    )
    return with_budget(totals, star.campaigns)


def _apply_deltas(kpis: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each commit's KPI upserts, marking campaigns with no exposures as deleted."""
    cumulative_window = (
        Window.partitionBy("campaign_id")
        .orderBy("commit_version")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    totals = (
        union_by_name([kpis, deltas])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _SUM_COLUMNS}
        )
        .filter(F.col("commit_version").isNotNull())
    )
    return _finalize_kpis(totals, "commit_version").withColumn(
        DELETED_COLUMN, F.col("total_exposures") == 0
    )


def _finalize_kpis(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    return totals.withColumn("avg_age", mean_age()).select(
        "campaign_id", *TOTAL_COLUMNS, "age_sum", "aged_exposures", *passthrough_cols
    )
