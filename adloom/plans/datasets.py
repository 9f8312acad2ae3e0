"""Jobs that generate, load and validate the six advertising tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.maintenance.cleaning import quarantine_invalid_exposures
from adloom.operators import quality
from adloom.operators.joins import union_by_name
from adloom.operators.star import StarSchema
from adloom.session import checkpoint, run_concurrently
from adloom.sources import synthetic
from adloom.sources.catalog import Schema
from adloom.sources.columns import AD_TABLES
from adloom.sources.loading import load_tables, open_inputs


def generate_ad_dataset(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    seed: int = 42,
    campaigns: int | None = None,
    ads: int | None = None,
    viewers: int | None = None,
    exposures: int | None = None,
    conversions: int | None = None,
) -> DataFrame:
    """Generate and save six related advertising tables, and validate the saved data.

    Unspecified sizes default to the row count of the corresponding table in ``input_dir``,
    producing a synthetic substitute that contains none of the real data.
    """
    sizes = _sizes(
        spark,
        input_dir,
        campaigns=campaigns,
        ads=ads,
        viewers=viewers,
        exposures=exposures,
        conversions=conversions,
    )
    schema = Schema.open(spark, schema_name)

    def save_and_audit(table_name: str) -> DataFrame:
        saved_table = schema.save(
            table_name, synthetic.generate_table(spark, table_name, sizes, seed)
        )
        report = checkpoint(
            synthetic.audit_generated_table(table_name, saved_table, sizes)
        )
        stats = report.first()
        if stats.bad_rows or not stats.row_count == stats.distinct_ids == sizes.of(
            table_name
        ):
            raise DataCheckFailed(f"a generated table breaks its own rules: {stats}")
        return report

    return union_by_name(run_concurrently(spark, save_and_audit, AD_TABLES))


def generate_exposures(
    spark: SparkSession,
    input_dir: str,
    *,
    seed: int = 42,
    exposures: int | None = None,
    ads: int | None = None,
    viewers: int | None = None,
) -> DataFrame:
    """Generate exposures with uniformly distributed ad and viewer IDs.

    Unspecified sizes default to the row count of the corresponding table in ``input_dir``.
    """
    sizes = _sizes(spark, input_dir, exposures=exposures, ads=ads, viewers=viewers)
    return synthetic.generate_table(spark, "exposures", sizes, seed)


def load_ad_tables(
    spark: SparkSession,
    input_dir: str,
    *,
    schema_name: str | None = None,
    preview_rows: int = 0,
) -> DataFrame:
    """Load the six tables into a schema, overwriting previous loads, and profile the saved data.

    If ``preview_rows`` is set, also print that many rows of each table.
    """
    schema = Schema.open(spark, schema_name)
    load_tables(open_inputs(spark, input_dir), schema)
    if preview_rows:
        for name in AD_TABLES:
            print(name)
            schema.preview(name, preview_rows).show(preview_rows)
    return union_by_name(
        quality.profile_columns(name, schema.table(name)) for name in AD_TABLES
    )


def validate_exposures(
    spark: SparkSession, input_dir: str, *, schema_name: str | None = None
) -> DataFrame:
    """Quarantine exposures with unmatched join keys or null timestamps, and report the reasons.

    These rows would be dropped from the fact table or have a null ``exposure_year``.
    """
    star = StarSchema.of(open_inputs(spark, input_dir))
    return (
        quarantine_invalid_exposures(Schema.open(spark, schema_name), star)
        .groupBy("exposure_id", "reasons")
        .agg(F.count("*").alias("copies"))
        .select("exposure_id", "copies", "reasons")
    )


def key_integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check referential integrity of all six foreign keys before tables are joined or shared."""
    return quality.check_referential_integrity(open_inputs(spark, input_dir))


def _sizes(
    spark: SparkSession, input_dir: str, **given: int | None
) -> synthetic.TableSizes:
    inputs = open_inputs(spark, input_dir)
    tables_to_count = [name for name, size in given.items() if size is None]
    row_counts = run_concurrently(
        spark, lambda name: inputs.table(name).count(), tables_to_count
    )
    return synthetic.TableSizes(
        **(given | dict(zip(tables_to_count, row_counts, strict=True)))
    )
