"""Tests for touch matching and attribution against a brute-force Python reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, product

import pytest

from adloom.errors import DataCheckFailed
from adloom.functions.time import DAY, HOUR, MICROSECOND, SECOND, WEEK
from adloom.operators import attribution
from adloom.operators.touches import Touches
from adloom.sources.columns import ATTRIBUTION_MODELS
from tests.compare import assert_rows_equal
from tests.tables import make_df

ADS = {
    "A1": ("C1", "banner"),
    "A2": ("C1", "pre-roll"),
    "A3": ("C2", None),
    "A4": (None, "banner"),
}
HALF_LIFE = 9 * HOUR
SHORT_HALF_LIVES = (HOUR, MICROSECOND)


class TouchScenario:
    """Events near the Unix epoch with frequent ties, lookback boundary cases and a small block size."""

    def __init__(self, spark, lookback):
        rng = random.Random(11)

        def random_time():
            jitter = timedelta(microseconds=rng.choice((-1, 0, 0, 0, 1)))
            timestamp = (
                datetime(1970, 1, 1) + rng.randrange(-9, 10) * lookback / 3 + jitter
            )
            return rng.choice([timestamp] * 20 + [None])

        def random_viewer():
            return rng.choice(["busy"] * 8 + ["a", "b", "c", "d", None])

        exposures = [
            (f"E{n}", rng.choice(list(ADS)), random_viewer(), random_time())
            for n in range(160)
        ]
        values = (None, -2.0, 0.5, 1e6)
        conversions = [
            (f"K{n}", random_viewer(), "sale", random_time(), rng.choice(values))
            for n in range(60)
        ]
        self.touches = Touches(
            make_df(spark, "conversions", conversions + conversions[:9]),
            make_df(spark, "exposures", exposures + exposures[:30]),
            make_df(spark, "ads", [(ad, *details) for ad, details in ADS.items()]),
            lookback,
            block_size=4,
        )
        # Map each (conversion, viewer, value) to its touches as (exposure, campaign, format, age).
        self.expected = {
            (conversion, viewer, value or 0.0): sorted(
                (
                    (exposure, *ADS[ad], converted_at - exposed_at)
                    for exposure, ad, exposed_viewer, exposed_at in exposures
                    if viewer
                    and viewer == exposed_viewer
                    and ADS[ad][0]
                    and converted_at
                    and exposed_at
                    if converted_at - lookback <= exposed_at <= converted_at
                ),
                key=lambda touch: (-touch[3], touch[0]),
            )
            for conversion, viewer, _, converted_at, value in conversions
        }


def reference_weights(model, touches, half_life=HALF_LIFE):
    scores = {
        "first_touch": [touch is touches[0] for touch in touches],
        "last_touch": [touch is touches[-1] for touch in touches],
        "linear": [1 for _ in touches],
        "time_decay": [
            2 ** ((touches[-1][3] - age) / half_life) for *_, age in touches
        ],
    }[model]
    return [score / sum(scores) for score in scores]


@pytest.fixture(scope="module", params=[WEEK, 5 * HOUR, 30 * DAY], ids=str)
def case(request, spark):
    return TouchScenario(spark, request.param)


@pytest.mark.parametrize("half_life", [HALF_LIFE, *SHORT_HALF_LIVES], ids=str)
def test_touch_pairs_match_reference(case, half_life):
    expected = [
        (
            conversion,
            exposure,
            viewer,
            campaign,
            age // SECOND,
            n + 1,
            len(touches),
            weights[n],
        )
        for (conversion, viewer, _), touches in case.expected.items()
        for weights in [reference_weights("time_decay", touches, half_life)]
        for n, (exposure, campaign, _, age) in enumerate(touches)
    ]
    assert len(expected) > 300
    assert_rows_equal(case.touches.pairs(half_life), expected)


@pytest.mark.parametrize(
    ("model", "half_life"),
    [
        *product(ATTRIBUTION_MODELS, [HALF_LIFE]),
        *product(["time_decay"], SHORT_HALF_LIVES),
    ],
    ids=str,
)
def test_campaign_credit_matches_reference(case, model, half_life):
    counts, values = Counter(), Counter()
    for (_, _, value), touches in case.expected.items():
        weights = reference_weights(model, touches, half_life)
        for (_, campaign, *_), weight in zip(touches, weights, strict=True):
            counts[campaign] += weight
            values[campaign] += weight * value
    credit_df = attribution.compute_campaign_credit(case.touches, model, half_life)
    assert_rows_equal(
        credit_df,
        [(campaign, counts[campaign], values[campaign]) for campaign in counts],
    )


def test_conversion_paths_match_reference(case):
    conversions_by_path = defaultdict(list)
    for (_, _, value), touches in case.expected.items():
        formats = groupby(ad_format or "unknown" for _, _, ad_format, _ in touches)
        conversions_by_path[">".join(ad_format for ad_format, _ in formats)].append(
            (value, len(touches))
        )
    expected = [
        (
            path,
            len(rows),
            sum(value for value, _ in rows),
            sum(n for _, n in rows) / len(rows),
        )
        for path, rows in conversions_by_path.items()
    ]
    assert_rows_equal(attribution.aggregate_conversion_paths(case.touches), expected)


def test_rejects_invalid_parameters(case):
    with pytest.raises(ValueError, match="unknown model"):
        attribution.compute_campaign_credit(case.touches, "u_shaped")
    with pytest.raises(ValueError, match="half-lives"):
        case.touches.shares(half_life=0 * DAY)


def test_rejects_weights_that_do_not_sum_to_one(spark):
    rows = [("R1", "K1", "E1", "linear", 0.5), ("R2", "K1", "E2", "linear", 0.5)]
    attribution.require_whole_weights(make_df(spark, "attributions", rows))
    with pytest.raises(DataCheckFailed):
        attribution.require_whole_weights(make_df(spark, "attributions", rows[:1]))
