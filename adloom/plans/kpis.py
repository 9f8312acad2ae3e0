"""Jobs that compute campaign KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.maintenance import layout
from adloom.operators import kpis, profiles
from adloom.operators.star import STAR_TABLES, StarSchema
from adloom.sources.loading import open_inputs, open_schema_with_inputs


def campaign_kpis(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Compute and save each campaign's viewers, exposures, budget and age statistics."""
    return layout.build_kpis(
        open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    )


def campaign_kpis_repartition(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Save the KPI table, then repartition it so that campaigns can be shared individually."""
    schema = open_schema_with_inputs(spark, input_dir, schema_name, STAR_TABLES)
    layout.build_kpis(schema)
    return layout.partition_kpis(schema)


def campaign_kpis_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute audit KPIs on deduplicated data, with exposure- and viewer-weighted age metrics."""
    return kpis.compute_deduplicated_kpis(StarSchema.of(open_inputs(spark, input_dir)))


def campaign_kpi_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report KPIs per ad, campaign, advertiser and overall, without double counting."""
    return kpis.compute_kpi_rollup(StarSchema.of(open_inputs(spark, input_dir)))


def kpis_age_at_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute KPIs from each viewer's profile as of the exposure timestamp."""
    inputs = open_inputs(spark, input_dir)
    return profiles.kpis_at_exposure(
        StarSchema.of(inputs), inputs.table("viewer_changes")
    )
