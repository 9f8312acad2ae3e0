"""Compare the bucketed ordering operators with equivalent window functions and Python loops."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adloom.functions.time import HOUR, to_micros
from adloom.operators.ordered import (
    count_by_state,
    get_latest_records,
    with_lag_or_lead,
    with_global_position,
)
from adloom.operators.snapshots import diff_snapshots
from adloom.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.sessions import settings


def generate_boundary_timestamps(rng, count):
    """Generate epoch-microsecond timestamps clustered around hour and day boundaries."""
    hours = (-25, -24, -1, 0, 1, 2, 23, 24, 25, 200)
    return [
        rng.choice(hours) * to_micros(HOUR) + rng.choice((-1, 0, 0, 1, 9))
        for _ in range(count)
    ]


def test_get_latest_records_returns_entire_latest_row_per_key(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "mid"),
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
    ]
    df = create_literal_df(
        spark, rows * 2, "k string, version int, change int, text string"
    )
    assert_rows_equal(get_latest_records(df, ["k"], ["version", "change"]), rows[2:])


def test_global_position_distributes_single_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("'same' AS k", "cast(id AS string) AS tie")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_position(df, ["k", "tie"])
    tiebreakers = sorted(map(str, range(4000)))
    assert_rows_equal(
        numbered_df,
        [
            ("same", tiebreaker, position)
            for position, tiebreaker in enumerate(tiebreakers)
        ],
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("following", [False, True])
def test_with_lag_or_lead_matches_window_functions(spark, following):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaabc"), timestamp, tiebreaker, rng.choice((None, "x", "y", "z")))
        for tiebreaker, timestamp in enumerate(
            [*generate_boundary_timestamps(rng, 200), None, None]
        )
    ]
    df = create_literal_df(spark, rows, "k string, at bigint, tie int, v string")
    window_expr = (F.lead if following else F.lag)("v").over(
        Window.partitionBy("k").orderBy("at", "tie")
    )
    actual_df = with_lag_or_lead(df, "other", "v", "k", ["tie"], following)
    assert_rows_equal(actual_df, df.withColumn("other", window_expr).collect())


def test_count_by_state_uses_state_as_of_event_time(spark):
    rng = random.Random(7)
    events = [
        (rng.choice("aaabcd"), timestamp, rng.choice("xy"))
        for timestamp in generate_boundary_timestamps(rng, 300)
    ]
    states = {
        (rng.choice("abc"), timestamp): rng.randrange(4)
        for timestamp in generate_boundary_timestamps(rng, 25)
    }
    states["a", None] = 9

    def get_state_as_of(key, timestamp):
        change_times = [
            t for k, t in states if k == key and t is not None and t <= timestamp
        ]
        return states.get((key, max(change_times, default=None)))

    actual_df = count_by_state(
        create_literal_df(spark, events, "k string, at bigint, kind string"),
        create_literal_df(
            spark,
            [(*k, v) for k, v in states.items()],
            "k string, at bigint, state int",
        ),
        key="k",
        by=["kind"],
    )
    expected = Counter(
        (key, kind, get_state_as_of(key, timestamp)) for key, timestamp, kind in events
    )
    totals_df = actual_df.groupBy("k", "kind", "state").sum("events")
    assert_rows_equal(totals_df, [(*group, count) for group, count in expected.items()])


def test_diff_snapshots_distinguishes_null_values_from_missing_rows(spark):
    schema_ddl = "id int, a string, b string"
    old_rows = [(1, "same", None), (2, None, None), (3, None, "x"), (4, "p", "q")]
    new_rows = [(1, "same", None), (3, "", "x"), (4, "P", None), (5, None, None)]
    diff_df = diff_snapshots(
        *(create_literal_df(spark, rows, schema_ddl) for rows in (old_rows, new_rows)),
        ["id"]
    )
    assert_rows_equal(
        diff_df.select("id", "change_kind", "changed_columns", "new.*"),
        [
            (2, "delete", [], None, None),
            (3, "update", ["a"], "", "x"),
            (4, "update", ["a", "b"], "P", None),
            (5, "insert", [], None, None),
        ],
    )
