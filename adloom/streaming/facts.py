"""Streaming jobs that write to the fact table or to a recipient's replica of it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import epoch_micros
from adloom.operators.corrections import CHANGE_ORDER, exposure_upserts, fact_upserts
from adloom.operators.joins import join_broadcast_or_salted
from adloom.operators.ordered import get_latest_records
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, StarSchema, exposure_year
from adloom.session import run_concurrently
from adloom.sharing.deliveries import Deliveries
from adloom.sharing.entitlements import (
    HIDEABLE_COLUMNS,
    Permissions,
    mask_hidden_columns,
)
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.keyed import MergedTable
from adloom.sources.scratch import materialize_to_parquet
from adloom.streaming.job import StreamJob

QUARANTINE_TABLE = "exposures_unjoined"
REPLICA_TABLE = "campaign_raw_replica"

_SEEN_IDS_TABLE = f"{FACT_TABLE}{INTERNAL_SEPARATOR}seen"


def ingest_exposures(schema: Schema, star: StarSchema) -> StreamJob:
    """Append deduplicated exposures to the fact table, quarantining unmatched rows unchanged.

    A watermark would bound the deduplication state but drop late rows, so seen IDs are stored in a
    table instead. Duplicates share an arrival time, which limits the lookup to the most recent
    files. The IDs are written last, so a retried batch identifies the same rows as new.

    The fact table may have been populated before the stream started. Its versions therefore
    continue from the current one, and the last ingested batch ID is tracked in its metadata.
    """
    arrival_time = epoch_micros("received_at").alias("arrival")
    schema.declare(_SEEN_IDS_TABLE, star.exposures.select("exposure_id", arrival_time))

    def append_facts(new_df: DataFrame, batch_id: int) -> None:
        fact_definition = schema.definition(FACT_TABLE)
        if fact_definition.notes.get("ingested", -1) < batch_id:
            facts_df = star.facts_from(new_df.filter("has_viewer"), exposure_year())
            version = (fact_definition.version or 0) + 1
            schema.append(
                FACT_TABLE,
                facts_df,
                version,
                FACT_PARTITIONS,
                notes={"ingested": batch_id},
            )

    def quarantine_unmatched(new_df: DataFrame, batch_id: int) -> None:
        unmatched_ad_df = new_df.filter("has_viewer").join(
            star.running_ads(), "ad_id", "left_anti"
        )
        unmatched_viewer_df = new_df.filter(~F.col("has_viewer"))
        unmatched_df = (
            unmatched_viewer_df.unionByName(unmatched_ad_df)
            .select(*star.exposures.columns)
            .distinct()
        )
        schema.append(QUARANTINE_TABLE, unmatched_df, batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_arrival = batch_df.agg(F.min(arrival_time)).first()[0]
        recent_ids_df = schema.table(_SEEN_IDS_TABLE).filter(
            F.col("arrival") >= F.lit(earliest_arrival)
        )
        # Materialize the recent IDs so their size is known when deciding whether to broadcast.
        seen_ids_df = materialize_to_parquet(recent_ids_df.select("exposure_id"))
        unseen_df = join_broadcast_or_salted(
            batch_df, seen_ids_df, ["exposure_id"], "left_anti"
        )
        new_df = star.over(unseen_df).viewed_once().persist()
        try:
            writers = (append_facts, quarantine_unmatched)
            run_concurrently(
                batch_df.sparkSession, lambda write: write(new_df, batch_id), writers
            )
            schema.append(
                _SEEN_IDS_TABLE, new_df.select("exposure_id", arrival_time), batch_id
            )
        finally:
            new_df.unpersist()

    return StreamJob(schema, FACT_TABLE, star.exposures, write_batch)


def replicate_facts(
    schema: Schema, star: StarSchema, changes_df: DataFrame
) -> StreamJob:
    """Maintain a fact table replica from a stream of corrections that may arrive out of order."""
    replica = MergedTable(schema, REPLICA_TABLE)
    if not replica.exists():
        initial_star = star.over(star.exposures.dropDuplicates(["exposure_id"]))
        replica.start(
            initial_star.facts(skewed_like=star.exposures),
            ["exposure_id"],
            CHANGE_ORDER,
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_records(
            exposure_upserts(batch_df), ["exposure_id"], list(CHANGE_ORDER)
        )
        replica.merge(fact_upserts(star, latest_df), batch_id)

    return StreamJob(schema, REPLICA_TABLE, changes_df, merge_batch)


def fan_out_to_recipients(
    schema: Schema,
    star: StarSchema,
    get_permissions: Callable[[], Permissions],
    columns: Sequence[Column | str],
    maskable_columns: Sequence[str] = HIDEABLE_COLUMNS,
) -> StreamJob:
    """Append ``columns`` of new fact rows to a separate directory for each entitled recipient.

    ``get_permissions`` is called for every batch, so revoking a grant stops the next delivery.
    Columns in ``maskable_columns`` are masked if they are hidden from the recipient.
    """

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_star = star.over(batch_df)
        entitled_df = get_permissions().entitled_rows(
            batch_star.facts(exposure_year()), batch_star.partitions()
        )
        masked_df = mask_hidden_columns(entitled_df, maskable_columns).select(
            "recipient_name", *columns
        )
        Deliveries(schema).deliver(masked_df, batch_id)

    return StreamJob(schema, "deliveries", star.exposures, deliver_batch)
