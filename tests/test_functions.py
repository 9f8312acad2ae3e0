"""Tests for timestamp arithmetic, zero-padded IDs and exact percentiles."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from adloom.functions import time
from adloom.functions.draws import format_padded_id
from adloom.functions.histogram import Histogram
from adloom.session import create_literal_df
from tests.compare import assert_rows_equal

# Min and max timestamps, values around the Unix epoch, and New York's DST gap and overlap.
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 58, 999_999),
    datetime(1970, 1, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def test_epoch_micros_round_trip_is_exact(spark):
    df = create_literal_df(
        spark,
        [(timestamp,) for timestamp in [*EDGE_CASE_TIMESTAMPS, None]],
        "t timestamp_ntz",
    )
    micros = time.epoch_micros("t")
    expected = [
        (t, time.to_micros(t - datetime(1970, 1, 1)), t) for t in EDGE_CASE_TIMESTAMPS
    ]
    assert_rows_equal(
        df.select("t", micros, time.from_epoch_micros(micros)), [*expected, (None,) * 3]
    )


def test_periods_and_seconds_round_toward_negative_infinity(spark):
    micros = [-1_000_001, -1_000_000, -1, 0, 999_999, 1_000_000]
    df = create_literal_df(spark, [(value,) for value in micros], "n bigint")
    actual_df = df.select(
        "n", time.micros_to_seconds("n"), time.floor_to_period("n", time.SECOND)
    )
    assert_rows_equal(actual_df, [(n, n // 10**6, n // 10**6 * 10**6) for n in micros])


def test_floor_to_period_rejects_zero_duration(spark):
    with pytest.raises(ValueError, match="longer than zero"):
        time.floor_to_period("n", timedelta())


def test_instant_converts_timezone_aware_datetime_to_utc(spark):
    timestamp = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert_rows_equal(
        spark.range(1).select(time.instant(timestamp)), [(datetime(2023, 12, 31, 23),)]
    )


def test_ids_longer_than_pad_width_are_not_truncated(spark):
    numbers_df = create_literal_df(spark, [(7,), (99_999,), (100_000,)], "n bigint")
    ids_df = numbers_df.select(format_padded_id("VIEW", 5, F.col("n")))
    assert_rows_equal(ids_df, [("VIEW00007",), ("VIEW99999",), ("VIEW100000",)])


def test_histogram_statistics_match_sort_based_reference(spark):
    rng, percentiles = random.Random(3), (25, 50, 90)
    groups = {
        size: sorted(rng.choices(range(-3, 9), k=size))
        for size in (1, 2, 3, 4, 10, 101)
    }
    counts = [
        (g, value, n)
        for g, values in groups.items()
        for value, n in Counter(values).items()
    ]
    df = create_literal_df(
        spark, [*counts, (0, None, 5), (4, None, 50)], "g int, v bigint, n bigint"
    )
    histogram = Histogram("v", "n")
    actual_df = (
        df.withColumns(histogram.ranks(["g"]))
        .groupBy("g")
        .agg(histogram.mean(), *map(histogram.percentile, percentiles))
    )
    expected = [
        (
            size,
            sum(values) / size,
            *(values[math.ceil(p * size / 100) - 1] for p in percentiles),
        )
        for size, values in groups.items()
    ]
    assert_rows_equal(actual_df, [*expected, (0, None, None, None, None)])
