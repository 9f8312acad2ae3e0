"""Propagate viewer profile inserts, updates and deletes to the saved fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.ordered import get_latest_records
from adloom.operators.profiles import CHANGE_ORDER, PROFILE, profile_upserts
from adloom.operators.sieve import Sieve, without_keys
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, StarSchema, exposure_year
from adloom.session import SMALL_TASKS, default_settings
from adloom.sources.batches import IngestProgress, get_unmerged_batches
from adloom.sources.catalog import Schema
from adloom.sources.scratch import materialize_to_parquet


def refresh_profiles(
    schema: Schema, star: StarSchema, changes: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Apply pending profile changes to the saved fact table and return the updated table.

    Each batch atomically replaces the rows of the affected viewers, re-joining only their
    exposures. Profiles are resolved from the full change log up to that batch, so an older change
    that arrives late has no effect. Tables with version history are rejected.
    """
    upserts = profile_upserts(changes)
    progress = IngestProgress(
        *schema.replaceable(FACT_TABLE).notes.get("profile_progress", ())
    )
    for batch in get_unmerged_batches(upserts, "change_id", num_batches, progress):
        cumulative_upserts = upserts.filter(F.col("change_id") <= batch.progress.cut)
        latest_upserts = get_latest_records(
            cumulative_upserts, ["viewer_id"], list(CHANGE_ORDER)
        )
        effective_upserts = materialize_to_parquet(
            latest_upserts.join(batch.rows.select("viewer_id").distinct(), "viewer_id")
        )
        profiles = effective_upserts.filter(~F.col("deleted")).select(
            "viewer_id", *PROFILE
        )
        affected_viewers = effective_upserts.select("viewer_id")
        affected_exposures, _ = Sieve(profiles, ["viewer_id"]).split(star.exposures)
        updated_facts = replace(
            star, exposures=affected_exposures, viewers=profiles
        ).facts(exposure_year())
        unchanged_facts = without_keys(
            schema.table(FACT_TABLE), affected_viewers, ["viewer_id"], FACT_PARTITIONS
        )
        facts = updated_facts.hint("rebalance", *FACT_PARTITIONS).unionByName(
            unchanged_facts
        )
        notes = {"profile_progress": list(batch.progress)}
        with default_settings(schema.spark, SMALL_TASKS):
            schema.save(
                FACT_TABLE, facts, FACT_PARTITIONS, notes=notes, rebalance=False
            )
    return schema.table(FACT_TABLE)
