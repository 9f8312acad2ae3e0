"""Markov chain attribution: the drop in conversion probability when each campaign is removed.

A journey is the sequence of campaigns a viewer saw up to their first conversion, and ends as
converted or lost. Spark aggregates all journeys into transition counts between campaigns. The
matrix has one row and column per campaign regardless of the number of exposures (8 MB for a
thousand campaigns), and NumPy inverts it once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.time import epoch_micros
from adloom.operators.ordered import with_lag_or_lead
from adloom.operators.shards import Transform
from adloom.operators.star import StarSchema
from adloom.session import prepare_join_lookup, create_literal_df


def compute_removal_effects(star: StarSchema, conversions: DataFrame) -> DataFrame:
    """Return the journey count, removal effect and attributed conversions for each campaign."""
    event_time = epoch_micros("timestamp").alias("at")
    first_conversions = prepare_join_lookup(
        conversions.groupBy("viewer_id").agg(F.min(event_time).alias("end")).dropna()
    )

    def truncate_at_conversion(df: DataFrame) -> DataFrame:
        return df.join(first_conversions, "viewer_id", "left").where(
            F.col("at") <= F.coalesce("end", "at")
        )

    def make_transition_counter(add_next_campaign: Transform) -> Transform:
        return lambda df: _count_transitions_per_viewer(
            add_next_campaign(truncate_at_conversion(df.distinct()))
        )

    def get_first_visits(df: DataFrame) -> DataFrame:
        return df.groupBy("viewer_id", "campaign_id").agg(F.min("at").alias("at"))

    visits = star.placed().select("exposure_id", "viewer_id", "campaign_id", event_time)
    viewer_transitions = star.shards.summarise(
        visits,
        make_transition_counter(_with_next_campaign_in_shard),
        make_transition_counter(_with_next_campaign_distributed),
    )
    transitions = (
        star.of_known_viewers(viewer_transitions)
        .groupBy("campaign_id", "next")
        .agg(F.sum("steps").alias("steps"), F.sum("converted").alias("converted"))
    )
    return (
        star.of_known_viewers(
            truncate_at_conversion(star.shards.summarise(visits, get_first_visits))
        )
        .groupBy("campaign_id")
        .agg(F.count("*").alias("journeys"))
        .join(_solve_chain(transitions), "campaign_id")
    )


def _with_next_campaign_in_shard(visits: DataFrame) -> DataFrame:
    """Add the ``next`` campaign to journeys that each fit into one task."""
    journey_window = Window.partitionBy("viewer_id").orderBy("at", "exposure_id")
    return visits.withColumn("next", F.lead("campaign_id").over(journey_window))


def _with_next_campaign_distributed(visits: DataFrame) -> DataFrame:
    """Add the ``next`` campaign to journeys of any length."""
    return with_lag_or_lead(
        visits,
        "next",
        "campaign_id",
        key="viewer_id",
        ties=["exposure_id"],
        following=True,
    )


def _count_transitions_per_viewer(transitions: DataFrame) -> DataFrame:
    """Count transitions from each campaign to the ``next``, which is null where a journey ends."""
    is_conversion = F.col("next").isNull() & F.col("end").isNotNull()
    return transitions.groupBy("viewer_id", "campaign_id", "next").agg(
        F.count("*").alias("steps"), F.count_if(is_conversion).alias("converted")
    )


def _solve_chain(transitions: DataFrame) -> DataFrame:
    """Solve the absorbing Markov chain for removal effects and attributed conversions.

    A campaign's conversion probability is the transition-weighted mean over its next states.
    Removing a campaign loses the paths that reach it and would have converted from there. The
    diagonal of the inverse matrix is the reciprocal of the expected number of paths reaching each
    campaign, so a single inversion covers every removal.
    """
    counts = transitions.toArrow().to_pandas()
    source_idx, campaigns = counts["campaign_id"].factorize(sort=True)
    target_idx = campaigns.get_indexer(counts["next"])
    has_next = target_idx >= 0
    n_transitions = counts["steps"].to_numpy(float)
    system_matrix = np.diag(np.bincount(source_idx, n_transitions).astype(float))
    system_matrix[source_idx[has_next], target_idx[has_next]] -= n_transitions[has_next]
    inverse = np.linalg.inv(system_matrix)
    conversions = np.bincount(source_idx, counts["converted"])
    lost_conversions = inverse @ conversions / inverse.diagonal()
    removal_effects = lost_conversions / (conversions.sum() or 1)
    credits = lost_conversions * conversions.sum() / (lost_conversions.sum() or 1)
    return create_literal_df(
        transitions.sparkSession,
        zip(campaigns, removal_effects, credits, strict=True),
        "campaign_id string, removal_effect double, credited_conversions double",
    )
