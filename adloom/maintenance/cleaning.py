"""Quarantine exposures that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.operators.quality import validate_exposures
from adloom.operators.star import StarSchema
from adloom.session import run_concurrently
from adloom.sources.catalog import Schema

ACCEPTED_TABLE = "exposures_accepted"
QUARANTINE_TABLE = "exposures_quarantine"


def quarantine_invalid_exposures(schema: Schema, star: StarSchema) -> DataFrame:
    """Split the exposures into an accepted and a quarantine table, and return the latter."""
    validated_df = validate_exposures(star)
    is_invalid = F.size("reasons") > 0
    outputs = {
        ACCEPTED_TABLE: validated_df.filter(~is_invalid).drop("reasons"),
        QUARANTINE_TABLE: validated_df.filter(is_invalid),
    }
    output_counts = run_concurrently(
        schema.spark, lambda name: schema.save(name, outputs[name]).count(), outputs
    )
    input_count = star.exposures.count()
    if sum(output_counts) != input_count:
        raise DataCheckFailed(
            f"{input_count} exposures were split into {output_counts[0]} and {output_counts[1]}"
        )
    return schema.table(QUARANTINE_TABLE)
