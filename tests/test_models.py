"""Validate models against brute-force references where exact results exist, otherwise on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.functions.time import instant
from adloom.models import ages, markov, propensity, segments, shapley
from adloom.plans import common_sql, learning
from adloom.session import create_literal_df
from adloom.sources.columns import AD_FORMATS, DEVICE_TYPES
from adloom.sources.files import InputFolder
from tests.compare import assert_rows_equal, run_duckdb_query, collect_sorted_rows
from tests.tables import NEW_YEAR, make_df, make_small_star

CUTOFF = datetime(2024, 7, 1)


@pytest.fixture(params=["small", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def load_facts_and_conversions(folder, timed=False):
    facts = run_duckdb_query(
        folder, f"WITH {common_sql.DISTINCT_FACTS} FROM facts"
    ).to_pylist()
    conversions = run_duckdb_query(folder, "FROM conversions").to_pylist()
    return (
        [fact for fact in facts if fact["exposure_timestamp"] or not timed],
        [
            conversion
            for conversion in conversions
            if conversion["timestamp"] or not timed
        ],
    )


def test_shapley_values_match_sum_over_all_coalitions(spark, folder):
    facts, conversions = load_facts_and_conversions(folder)
    converters = {row["viewer_id"] for row in conversions}
    channels_by_viewer = defaultdict(set)
    for fact in facts:
        if (channel := (fact["ad_format"], fact["ad_duration"])) in shapley.CHANNELS:
            channels_by_viewer[fact["viewer_id"]].add(channel)

    def compute_coalition_value(coalition):
        outcomes = [
            viewer in converters
            for viewer in channels_by_viewer
            if channels_by_viewer[viewer] <= coalition
        ]
        return sum(outcomes) / len(outcomes) if outcomes else 0.0

    def compute_shapley_value(channel):
        other_channels = [other for other in shapley.CHANNELS if other != channel]
        return sum(
            (
                compute_coalition_value({*subset, channel})
                - compute_coalition_value(set(subset))
            )
            / (9 * math.comb(8, size))
            for size in range(9)
            for subset in combinations(other_channels, size)
        )

    expected = [
        (*c, sum(c in s for s in channels_by_viewer.values()), compute_shapley_value(c))
        for c in shapley.CHANNELS
    ]
    assert_rows_equal(learning.attribution_shapley(spark, folder), expected)


def reference_removal_effects(folder):
    """Compute removal effects by solving the Markov chain once per removed campaign."""
    facts, conversions = load_facts_and_conversions(folder, timed=True)
    conversions.sort(key=lambda row: row["timestamp"], reverse=True)
    first_conversion_times = {row["viewer_id"]: row["timestamp"] for row in conversions}
    journeys = defaultdict(list)
    for fact in sorted(
        facts, key=lambda row: (row["exposure_timestamp"], row["exposure_id"])
    ):
        if fact["exposure_timestamp"] <= first_conversion_times.get(
            fact["viewer_id"], datetime.max
        ):
            journeys[fact["viewer_id"]].append(fact["campaign_id"])
    journey_counts = Counter(
        campaign for journey in journeys.values() for campaign in set(journey)
    )
    start, converted, not_converted = range(3)
    state_index = {
        campaign: index for index, campaign in enumerate(journey_counts, start=3)
    }
    transition_counts = np.zeros((len(state_index) + 3,) * 2)
    for viewer, journey in journeys.items():
        end = converted if viewer in first_conversion_times else not_converted
        for transition in pairwise([start, *map(state_index.get, journey), end]):
            transition_counts[transition] += 1

    def compute_conversion_prob(removed_state):
        transition_probs = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_probs[removed_state] = 0
        return np.linalg.inv(np.eye(len(transition_probs)) - transition_probs)[
            start, converted
        ]

    effects = {
        c: float(
            1
            - compute_conversion_prob(state_index[c])
            / compute_conversion_prob(not_converted)
        )
        for c in journey_counts
    }
    conversions_per_effect = float(transition_counts[:, converted].sum()) / (
        sum(effects.values()) or 1
    )
    return [
        (c, journey_counts[c], effects[c], effects[c] * conversions_per_effect)
        for c in journey_counts
    ]


def test_markov_removal_effects_match_reference(spark, folder):
    assert_rows_equal(
        learning.attribution_markov(spark, folder), reference_removal_effects(folder)
    )


def test_removal_effects_are_zero_without_conversions(spark):
    star = make_small_star(
        spark, [("E1", "A1", "V20", NEW_YEAR), ("E2", "A2", "V20", NEW_YEAR)]
    )
    effects_df = markov.compute_removal_effects(star, make_df(spark, "conversions", []))
    assert_rows_equal(effects_df, [("C1", 1, 0.0, 0.0), ("C2", 1, 0.0, 0.0)])


def test_format_effects_match_newtons_method(spark, folder):
    facts, conversions = load_facts_and_conversions(folder, timed=True)
    conversion_days = {
        (row["viewer_id"], row["timestamp"].toordinal()) for row in conversions
    }
    viewer_days = defaultdict(Counter)
    for fact in facts:
        viewer_days[fact["viewer_id"], fact["exposure_timestamp"].toordinal()][
            fact["ad_format"]
        ] += 1
    features = [
        [1, *(math.log1p(counts[ad_format]) for ad_format in AD_FORMATS)]
        for counts in viewer_days.values()
    ]
    x = np.array(features).reshape(-1, 4)
    y = np.array(
        [
            (v, day) in conversion_days or (v, day + 1) in conversion_days
            for v, day in viewer_days
        ],
        float,
    )
    weights, ridge = np.zeros(4), np.diag([0, 0.001, 0.001, 0.001]) * len(y)
    for _ in range(25 if viewer_days else 0):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )

    actual = collect_sorted_rows(learning.attribution_learned_effects(spark, folder))
    assert {row[0]: row[1:] for row in actual} == {
        term: (
            pytest.approx(weights[i], abs=1e-3) if viewer_days else None,
            present.sum(),
            y[present].sum(),
        )
        for i, term in enumerate(["intercept", *AD_FORMATS])
        for present in [x[:, i] > 0]
    }


def test_propensity_meets_auc_and_calibration_thresholds_for_next_month(
    spark, medium_dir
):
    scores_pdf = learning.conversion_propensity(spark, medium_dir).toArrow().to_pandas()
    labels = scores_pdf["converted"]
    u_statistic = (
        scores_pdf["score"].rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert u_statistic / (labels.sum() * (~labels).sum()) >= 0.62
    assert 1 / 1.5 <= scores_pdf["score"].mean() / labels.mean() <= 1.5


def test_propensity_ignores_duplicates_and_events_unavailable_at_cutoff(spark, odd_dir):
    inputs = InputFolder(spark, odd_dir)
    viewers_df, *event_dfs = map(inputs.table, ("viewers", "exposures", "conversions"))
    is_before_cutoff = (F.col("timestamp") < instant(CUTOFF)) & (
        F.col("received_at") < instant(CUTOFF)
    )
    scores = collect_sorted_rows(
        propensity.predict_conversion_scores(viewers_df, *event_dfs, CUTOFF)
    )
    pre_cutoff_dfs = [df.where(is_before_cutoff).distinct() for df in event_dfs]
    assert_rows_equal(
        propensity.predict_conversion_scores(viewers_df, *pre_cutoff_dfs, CUTOFF),
        scores,
    )
    assert len(scores) == viewers_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )


def test_age_estimates_beat_mean_baseline_on_held_out_viewers(spark, medium_dir):
    viewers_pdf = learning.viewer_age_estimate(spark, medium_dir).toArrow().to_pandas()
    train_pdf, test_pdf = (
        viewers_pdf[viewers_pdf["split"] == split] for split in ("train", "test")
    )
    error = np.linalg.norm(test_pdf["estimated_age"] - test_pdf["age"])
    assert error <= 0.9 * np.linalg.norm(train_pdf["age"].mean() - test_pdf["age"])


def test_held_out_and_invalid_ages_do_not_affect_estimates(spark, odd_dir):
    viewers_df, *other_dfs = map(
        InputFolder(spark, odd_dir).table, ("viewers", "exposures", "ads")
    )
    perturbed_age = F.expr(
        "if(age BETWEEN 18 AND 80, if(viewer_id RLIKE '[05]$', 77, age), 5)"
    )

    def collect_estimates(df):
        return collect_sorted_rows(ages.estimate_ages(df, *other_dfs).drop("age"))

    baseline = collect_estimates(viewers_df)
    assert collect_estimates(viewers_df.withColumn("age", perturbed_age)) == baseline
    assert len(baseline) == viewers_df.count() and all(
        18 <= age <= 80 for *_, age in baseline
    )


def test_segments_have_low_inertia_and_assign_viewers_to_nearest_centroid(
    spark, medium_dir
):
    viewers_pdf = learning.viewer_segments(spark, medium_dir).toArrow().to_pandas()
    points = viewers_pdf[list(segments.DEVICE_SHARE_COLUMNS)].to_numpy()
    labels = viewers_pdf["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3} and np.allclose(points.sum(axis=1), 1)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_features_use_deduplicated_exposures_of_known_viewers_and_device_types(
    spark, odd_dir
):
    exposures = run_duckdb_query(
        odd_dir, "SELECT DISTINCT * FROM exposures SEMI JOIN viewers USING (viewer_id)"
    )
    device_counts = defaultdict(Counter)
    for row in exposures.to_pylist():
        if row["device_type"] in DEVICE_TYPES:
            device_counts[row["viewer_id"]][row["device_type"]] += 1
    expected = [
        (v, *(n[device] / n.total() for device in DEVICE_TYPES))
        for v, n in device_counts.items()
    ]
    assert_rows_equal(
        learning.viewer_segments(spark, odd_dir).drop("segment"), expected
    )


@pytest.mark.parametrize(
    ("mobile", "used"), [((1.0, 0.9, 0.8, 0.7), 4), ((0.5, 0.6), 2)]
)
def test_clustering_uses_as_many_segments_as_distinct_points_allow(spark, mobile, used):
    schema_ddl = ", ".join(f"{name} double" for name in segments.DEVICE_SHARE_COLUMNS)
    device_mix_df = create_literal_df(
        spark, [(share, 1 - share, 0.0, 0.0) for share in mobile] * 3, schema_ddl
    )
    assignments = set(
        collect_sorted_rows(
            segments.with_segments(device_mix_df).select("mobile_share", "segment")
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == used


def test_clustering_raises_when_not_converged(spark, small_dir):
    device_mix_df = segments.compute_device_mix(
        *map(InputFolder(spark, small_dir).table, ("viewers", "exposures"))
    )
    with pytest.raises(DataCheckFailed, match="stable segments"):
        segments.with_segments(device_mix_df, max_passes=1)


@pytest.mark.parametrize(
    "job",
    [
        learning.conversion_propensity,
        learning.viewer_age_estimate,
        learning.viewer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
