"""Campaign metrics updated incrementally from a stream of exposures.

Spark cannot apply skew join optimization in a stateful stream, so viewers are joined in the sink,
after each batch has been aggregated by viewer.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import HOUR, from_epoch_micros, floor_to_period
from adloom.operators.joins import union_by_name
from adloom.operators.kpis import KPI_TABLE, compute_kpis_from_histogram, with_budget
from adloom.operators.sketches import estimated_viewers, viewer_sketch
from adloom.operators.star import StarSchema
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.keyed import COMPACTION_INTERVAL
from adloom.streaming.job import (
    ALLOWED_LATENESS,
    StreamJob,
    filter_on_time_events,
    pre_deduplicate,
    watermark_delay,
)

HOURLY_TABLE = "campaign_hourly_delivery"

_AGE_STATE_TABLE = f"{KPI_TABLE}{INTERNAL_SEPARATOR}ages"
_HOURLY_INCREMENTS_TABLE = f"{HOURLY_TABLE}{INTERNAL_SEPARATOR}additions"
_HOURLY_TOTALS_SQL = """
    SELECT campaign_id, hour_start, sum(exposures) AS exposures, sum(viewers) AS viewers,
           sum(ad_seconds) AS ad_seconds
    FROM {additions}
    GROUP BY campaign_id, hour_start
"""


def maintain_live_kpis(schema: Schema, star: StarSchema) -> StreamJob:
    """Overwrite the KPI table after every batch of ``star.exposures``, including all late rows.

    State is a table with an exposure count and an HLL sketch of viewers per campaign and age, so
    it does not grow with the stream. Only ``total_viewers`` is approximate.
    """

    def update_kpis(batch_df: DataFrame, batch_id: int) -> None:
        age_stats_df = (
            star.over(batch_df)
            .per_viewer("campaign_id", profile=("age",))
            .groupBy("campaign_id", "age")
            .agg(
                F.sum("exposures").alias("exposures"), viewer_sketch().alias("viewers")
            )
        )
        merged_sketch = F.hll_union_agg("viewers")
        state_definition = schema.definition(_AGE_STATE_TABLE)
        if state_definition.commits:
            age_stats_df = (
                union_by_name(
                    [
                        schema.table(_AGE_STATE_TABLE, state_definition.version),
                        age_stats_df,
                    ]
                )
                .groupBy("campaign_id", "age")
                .agg(
                    F.sum("exposures").alias("exposures"),
                    merged_sketch.alias("viewers"),
                )
            )
        if not state_definition.holds(batch_id):
            schema.save(_AGE_STATE_TABLE, age_stats_df, version=batch_id)
        histogram_df = with_budget(schema.table(_AGE_STATE_TABLE), star.campaigns)
        kpis_df = compute_kpis_from_histogram(
            histogram_df, estimated_viewers(merged_sketch)
        )
        schema.save(KPI_TABLE, kpis_df, version=batch_id)

    return StreamJob(schema, KPI_TABLE, star.exposures, update_kpis)


def aggregate_hourly_delivery(
    schema: Schema, star: StarSchema, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Count each campaign's on-time exposures and exact distinct viewers per hour.

    Each exposure is exploded into two marker rows for its hour, one for the exposure and one for
    its viewer. Deduplicating the markers turns both distinct counts into plain counts, with state
    keys granular enough for a campaign of any size. Every batch appends the counts of its new
    markers, so the table always includes the latest hours. The watermark evicts an hour's state
    once no more on-time events can arrive for it.
    """
    dedup_keys = ["campaign_id", "hour_start", "viewer_id", "exposure_id"]
    exploded_df = (
        star.over(filter_on_time_events(star.exposures, lateness))
        .placed()
        .withColumn("hour_start", floor_to_period("at", HOUR))
        .withColumn("exposure_id", F.explode(F.array("exposure_id", F.lit(None))))
    )
    markers_df = (
        pre_deduplicate(exploded_df.select(*dedup_keys, "ad_duration"))
        .withColumn("hour_start", F.timestamp_micros("hour_start"))
        .withWatermark("hour_start", watermark_delay(lateness, slack=2 * HOUR))
        .dropDuplicates(dedup_keys)
    )

    def append_increments(new_markers_df: DataFrame, batch_id: int) -> bool:
        appended = schema.append(
            _HOURLY_INCREMENTS_TABLE,
            _aggregate_hourly_markers(new_markers_df, star),
            batch_id,
        )
        if not schema.definition(HOURLY_TABLE).query:
            increments_table = schema.qualified(_HOURLY_INCREMENTS_TABLE)
            schema.define_view(
                HOURLY_TABLE, _HOURLY_TOTALS_SQL.format(additions=increments_table)
            )
        if (
            len(schema.definition(_HOURLY_INCREMENTS_TABLE).commits)
            >= COMPACTION_INTERVAL
        ):
            schema.save(
                _HOURLY_INCREMENTS_TABLE, schema.table(HOURLY_TABLE), ends_history=True
            )
        return appended

    return StreamJob(schema, HOURLY_TABLE, markers_df, append_increments)


def _aggregate_hourly_markers(markers_df: DataFrame, star: StarSchema) -> DataFrame:
    is_exposure = F.col("exposure_id").isNotNull()
    aggregations = {
        "exposures": F.count_if(is_exposure),
        "viewers": F.count_if(~is_exposure),
        "ad_seconds": F.zeroifnull(F.sum(F.when(is_exposure, F.col("ad_duration")))),
    }
    per_viewer_df = markers_df.groupBy("campaign_id", "hour_start", "viewer_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        star.of_known_viewers(per_viewer_df)
        .groupBy(
            "campaign_id",
            from_epoch_micros(F.unix_micros("hour_start")).alias("hour_start"),
        )
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
