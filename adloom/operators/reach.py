"""Reach metrics: daily distinct viewers per campaign and audience overlap between campaigns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.ordered import CUMULATIVE_FRAME
from adloom.operators.star import StarSchema
from adloom.session import checkpoint, create_literal_df


def compute_daily_reach(star: StarSchema, window_days: int = 7) -> DataFrame:
    """Compute exact daily, new, trailing-window and cumulative viewer counts per campaign.

    Each exposure date keeps a viewer in the trailing window for ``window_days``. Each such
    interval emits +1 at its start, excluding any overlap with the viewer's previous interval, and
    -1 at its end. A running sum then gives the distinct count without a range join.
    """
    day = F.col("exposure_date")
    viewer_days = star.per_viewer(
        "campaign_id", F.col("timestamp").cast("date").alias("exposure_date"), once=True
    ).filter(day.isNotNull())
    previous_day = F.lag(day).over(
        Window.partitionBy("viewer_id", "campaign_id").orderBy(day)
    )
    deltas = (
        (day, 0),
        (F.greatest(day, F.date_add("previous", window_days)), 1),
        (F.date_add(day, window_days), -1),
    )
    delta_events = F.array(
        *(
            F.struct(date.alias("exposure_date"), F.lit(step).alias("step"))
            for date, step in deltas
        )
    )
    is_exposure = F.col("step") == 0
    cumulative_window = (
        Window.partitionBy("campaign_id").orderBy(day).rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        viewer_days.withColumn("previous", previous_day)
        .select("campaign_id", "exposures", "previous", F.inline(delta_events))
        .groupBy("campaign_id", "exposure_date")
        .agg(
            F.sum(F.when(is_exposure, F.col("exposures"))).alias("exposures"),
            F.count_if(is_exposure).alias("viewers"),
            F.count_if(is_exposure & F.col("previous").isNull()).alias("new_viewers"),
            F.sum("step").alias("step"),
        )
        .withColumns(
            {
                f"viewers_{window_days}d": F.sum("step").over(cumulative_window),
                "cumulative_viewers": F.sum("new_viewers").over(cumulative_window),
            }
        )
        .filter(F.col("viewers") > 0)
        .drop("step")
    )


def compute_audience_overlap(star: StarSchema, matrix_width: int = 1000) -> DataFrame:
    """Compute the exact number of viewers shared by each pair of campaigns.

    For the binary viewer-by-campaign matrix X, the overlap is the co-occurrence matrix X'X, which
    is a sum over viewers. Each task computes the product for its own viewers, so campaign pairs
    are never exploded per viewer and only partial counts are shuffled. The diagonal holds the
    audience sizes. Batches with more than ``matrix_width`` distinct campaigns are split in half.
    """

    # Nested so that it is pickled by value: executors may not have this package installed.
    def count_cooccurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            campaign_sets = batch.column("campaigns")
            encoded = campaign_sets.flatten().dictionary_encode()
            if len(encoded.dictionary) > matrix_width and len(campaign_sets) > 1:
                yield from count_cooccurrences(
                    [batch[: len(campaign_sets) // 2], batch[len(campaign_sets) // 2 :]]
                )
                continue
            viewer_idx = np.repeat(
                np.arange(len(campaign_sets)), campaign_sets.value_lengths().to_numpy()
            )
            incidence = np.zeros((len(campaign_sets), len(encoded.dictionary)))
            incidence[viewer_idx, encoded.indices.to_numpy()] = 1
            counts = np.triu(incidence.T @ incidence).astype(np.int64)
            row_idx, col_idx = np.nonzero(counts)
            arrays = [
                encoded.dictionary.take(row_idx),
                encoded.dictionary.take(col_idx),
                counts[row_idx, col_idx],
            ]
            yield pa.record_batch(arrays, names=["one", "other", "viewers"])

    pair_counts = checkpoint(
        _collect_campaign_sets(star)
        .mapInArrow(count_cooccurrences, "one string, other string, viewers bigint")
        .groupBy(
            F.least("one", "other").alias("campaign_a"),
            F.greatest("one", "other").alias("campaign_b"),
        )
        .agg(F.sum("viewers").alias("common_viewers"))
    )
    is_diagonal = F.col("campaign_a") == F.col("campaign_b")
    audience_sizes = pair_counts.filter(is_diagonal).drop("campaign_b")
    union_size = F.col("viewers_a") + F.col("viewers_b") - F.col("common_viewers")
    return (
        pair_counts.filter(~is_diagonal)
        .join(audience_sizes.toDF("campaign_a", "viewers_a"), "campaign_a")
        .join(audience_sizes.toDF("campaign_b", "viewers_b"), "campaign_b")
        .select("campaign_a", "campaign_b", "viewers_a", "viewers_b", "common_viewers")
        .withColumn("jaccard", F.col("common_viewers") / union_size)
    )


def build_greedy_reach_plan(star: StarSchema, max_campaigns: int = 10) -> DataFrame:
    """Greedily select the campaigns that add the most incremental reach.

    Exposures are aggregated once into a campaign set per viewer. Each iteration then scans those
    sets once, shuffles a count per campaign and collects a single row to the driver.
    """
    campaign_sets = checkpoint(_collect_campaign_sets(star))

    def count_viewers(df: DataFrame) -> DataFrame:
        campaigns = df.select(F.explode("campaigns").alias("campaign_id"))
        return campaigns.groupBy("campaign_id").agg(F.count("*").alias("viewers"))

    plan = []
    unreached = campaign_sets
    cumulative_reach = 0
    for pick_number in range(1, max_campaigns + 1):
        best = (
            count_viewers(unreached).orderBy(F.desc("viewers"), "campaign_id").first()
        )
        if best is None:
            break
        cumulative_reach += best.viewers
        plan.append((pick_number, best.campaign_id, best.viewers, cumulative_reach))
        unreached = unreached.filter(~F.array_contains("campaigns", best.campaign_id))
    schema = "pick_number int, campaign_id string, added_viewers bigint, cumulative_viewers bigint"
    return (
        count_viewers(campaign_sets)
        .join(
            create_literal_df(campaign_sets.sparkSession, plan, schema), "campaign_id"
        )
        .select(
            "pick_number",
            "campaign_id",
            "viewers",
            "added_viewers",
            "cumulative_viewers",
        )
    )


def _collect_campaign_sets(star: StarSchema) -> DataFrame:
    """Return one campaign set per viewer. Set size is bounded by the number of campaigns."""
    campaign_sets = (
        star.placed()
        .groupBy("viewer_id")
        .agg(F.collect_set("campaign_id").alias("campaigns"))
    )
    return star.of_known_viewers(campaign_sets).select("campaigns")
