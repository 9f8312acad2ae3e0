"""Streaming tests: mid-batch failures, out-of-order events and state eviction."""

from datetime import timedelta

import pyarrow.dataset as ds
import pytest

from adloom.errors import DataCheckFailed
from adloom.functions.time import DAY, HOUR
from adloom.maintenance.compaction import compact
from adloom.operators.joins import key_hash
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, exposure_year
from adloom.plans import kpis_sql
from adloom.session import create_literal_df
from adloom.sharing.deliveries import Deliveries
from adloom.sharing.registry import Registry, SharedObject
from adloom.sources.batches import IncrementalLoader, compute_batch_boundaries
from adloom.sources.catalog import Schema
from adloom.sources.definitions import BATCH_COLUMN
from adloom.streaming import facts, metrics, touches
from tests.compare import (
    assert_rows_equal,
    data_files,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.sessions import with_scan_counter, settings
from tests.tables import NEW_YEAR, make_df, make_small_star


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Use few partitions for speed: each stream start opens one state store per operator and partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class ManualStreamSource:
    """A streaming source backed by one input table that tests append batches to."""

    def __init__(self, schema, table):
        self.schema = schema
        self.table = table
        self.deliveries = 0

    def deliver(self, *rows):
        self.deliveries += 1
        self.schema.append(
            self.table, make_df(self.schema.spark, self.table, rows), self.deliveries
        )
        return self.schema.stream(self.table).drop(BATCH_COLUMN)


def exposure(exposure_id, day_offset, delay=timedelta(), viewer="V20"):
    event_time = NEW_YEAR + day_offset * DAY
    return exposure_id, "A1", viewer, event_time, None, None, event_time + delay


def conversion(conversion_id, day_offset, viewer="V20"):
    event_time = NEW_YEAR + day_offset * DAY
    return conversion_id, viewer, "sale", event_time, 1.0, event_time


def assert_close_to_batch_kpis(streaming_kpis, input_dir):
    batch_kpis = collect_sorted_rows(
        run_duckdb_query(input_dir, kpis_sql.CAMPAIGN_KPIS)
    )
    expected = [
        (
            campaign,
            pytest.approx(reach, rel=0.05, abs=2),
            row_count,
            budget,
            pytest.approx(age),
            *ranks,
        )
        for campaign, reach, row_count, budget, age, *ranks in batch_kpis
    ]
    assert collect_sorted_rows(streaming_kpis) == expected


def test_ingest_appends_to_existing_fact_table(spark, schema):
    source = ManualStreamSource(schema, "exposures")
    star = make_small_star(spark, [exposure("built", 0)])
    schema.save(FACT_TABLE, star.facts(exposure_year()), FACT_PARTITIONS)
    valid_row = exposure("new", 1)
    unmatched_row = exposure("stranger", 1, viewer="unknown")
    for rows in (
        [valid_row, unmatched_row],
        [unmatched_row, valid_row, exposure("last", 2)],
    ):
        facts.ingest_exposures(schema, star.over(source.deliver(*rows))).catch_up()
    assert_rows_equal(
        schema.table(FACT_TABLE).select("exposure_id"),
        [("built",), ("new",), ("last",)],
    )
    assert_rows_equal(schema.table(facts.QUARANTINE_TABLE), [unmatched_row])


def test_deliveries_mask_hidden_columns_and_stop_after_revoke(spark, schema):
    source = ManualStreamSource(schema, "exposures")
    star = make_small_star(spark)
    schema.declare(FACT_TABLE, star.facts())
    registry = Registry(schema)
    registry.offer("s", "ann", SharedObject(FACT_TABLE, hidden_columns=("ad_id",)))
    registry.offer("t", "bob", SharedObject(FACT_TABLE))
    for exposure_id in ("first", "second"):
        stream = star.over(source.deliver(exposure(exposure_id, 0)))
        facts.fan_out_to_recipients(
            schema, stream, registry.permissions, ["exposure_id", "ad_id"]
        ).catch_up()
        registry.revoke("t", "bob")
    expected = [("ann", "first", None), ("ann", "second", None), ("bob", "first", "A1")]
    assert_rows_equal(Deliveries(schema).read(), expected)


def test_replay_scans_input_twice_and_fails_on_new_rows_below_high_water_mark(
    spark, schema
):
    rows = [exposure(f"E{day}", min(day, 3)) for day in range(30)]
    source_df, get_scan_count = with_scan_counter(make_df(spark, "exposures", rows))
    boundaries = compute_batch_boundaries([source_df], "received_at", 6)
    loader = IncrementalLoader(schema, "inbox", source_df, "received_at", boundaries)
    assert [loader.append(boundary) for boundary in boundaries + boundaries[:1]] == [
        True
    ] * 6 + [False]
    assert get_scan_count() == 2
    assert_rows_equal(schema.table("inbox"), rows)
    with_late_row_df = make_df(spark, "exposures", [*rows, exposure("late", 1)])
    with pytest.raises(DataCheckFailed, match="behind its last received_at"):
        IncrementalLoader(schema, "inbox", with_late_row_df, "received_at", boundaries)


def count_state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def test_hourly_window_accepts_rows_up_to_one_day_late_then_is_evicted(spark, schema):
    source = ManualStreamSource(schema, "exposures")
    star = make_small_star(spark)

    def run_batch(*rows):
        return metrics.aggregate_hourly_delivery(
            schema, star.over(source.deliver(*rows))
        ).catch_up()

    run_batch(exposure("prompt", 0), exposure("early", 2, -DAY))
    too_late = exposure("too late", 0, DAY + timedelta(seconds=1), "V60")
    before_eviction = run_batch(
        exposure("prompt", 0), exposure("late", 0, DAY), too_late, exposure("next", 9)
    )
    assert (
        count_state_rows(run_batch(exposure("next", 9)))
        == 2
        < count_state_rows(before_eviction)
    )
    assert_rows_equal(
        schema.table(metrics.HOURLY_TABLE),
        [
            ("C1", NEW_YEAR + day * DAY, n, 1, 15 * n)
            for day, n in [(0, 2), (2, 1), (9, 1)]
        ],
    )


def test_stream_join_matches_in_either_arrival_order_and_evicts_old_state(schema):
    exposure_source = ManualStreamSource(schema, "exposures")
    conversion_source = ManualStreamSource(schema, "conversions")

    def run_batch(exposures, conversions):
        streams = exposure_source.deliver(*exposures), conversion_source.deliver(
            *conversions
        )
        return touches.match_touches(schema, *streams).catch_up()

    run_batch([exposure("a week before", 0)], [conversion("K1", 7)])
    before_eviction = run_batch(
        [exposure("arrives after", 7, DAY), exposure("E", 40)], [conversion("K2", 39)]
    )
    assert (
        count_state_rows(run_batch([exposure("E", 40)], []))
        < count_state_rows(before_eviction) / 2
    )
    matches_df = schema.table(touches.MATCHES_TABLE).select(
        "conversion_id", "exposure_id"
    )
    assert_rows_equal(matches_df, [("K1", "a week before"), ("K1", "arrives after")])


def test_matching_keeps_one_state_row_per_event_and_evicts_expired_events(schema):
    exposure_source = ManualStreamSource(schema, "exposures")
    conversion_source = ManualStreamSource(schema, "conversions")

    def run_batch(exposures, conversions):
        streams = exposure_source.deliver(*exposures), conversion_source.deliver(
            *conversions
        )
        return touches.match_touches(schema, *streams).catch_up()

    first_query = run_batch(
        [exposure("oldest", 0), exposure("early", 9, -DAY)] * 2, [conversion("K1", 8)]
    )
    assert count_state_rows(first_query) == 3
    late_conversion = (*conversion("late", 7)[:-1], NEW_YEAR + 8 * DAY)
    run_batch([exposure("E", 40)], [late_conversion, conversion("K2", 40)])
    matches_df = schema.table(touches.MATCHES_TABLE).select(
        "conversion_id", "exposure_id"
    )
    assert_rows_equal(matches_df, [("late", "oldest"), ("K2", "E")])
    assert (
        schema.table(f"{touches.MATCHES_TABLE}__held")
        .filter("exposure_id = 'oldest'")
        .isEmpty()
    )


def test_salting_distributes_hot_key_across_tasks(spark, schema):
    skewed_rows = [exposure(f"busy {n}", n / 86_400) for n in range(1000)]
    skewed_rows += [exposure(f"other {n}", 0, viewer=f"V{n}x") for n in range(2000)]
    hot_key = (
        create_literal_df(spark, [("V20",)], "viewer_id string")
        .select(key_hash(["viewer_id"]))
        .first()
    )
    exposure_stream = ManualStreamSource(schema, "exposures").deliver(*skewed_rows)
    conversion_stream = ManualStreamSource(schema, "conversions").deliver(
        conversion("K1", 7)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        salting = touches.SaltingConfig(salts=1, busy=list(hot_key))
        touches.match_touches(
            schema, exposure_stream, conversion_stream, spread=salting
        ).catch_up()
    files = data_files(schema.definition(touches.MATCHES_TABLE).storage.location)
    rows_per_task = [ds.dataset(path).count_rows() for path in files]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) < 400


def test_last_touch_decision_waits_for_late_exposures(spark, schema):
    exposure_source = ManualStreamSource(schema, "exposures")
    conversion_source = ManualStreamSource(schema, "conversions")
    decisions = touches.LastTouchDecisions(schema, make_small_star(spark).ads)

    def run_batch(exposures, conversions):
        decisions.job(
            exposure_source.deliver(*exposures), conversion_source.deliver(*conversions)
        ).catch_up()
        return schema.table(touches.DECISIONS_TABLE).select(
            "conversion_id", "exposure_id"
        )

    assert_rows_equal(
        run_batch(
            [exposure("older", 0), exposure("after", 1.1)], [conversion("K1", 1)]
        ),
        [],
    )
    next_exposures = [
        exposure("newer", 0.9, 20 * HOUR),
        exposure("other viewer", 30, viewer="V40"),
    ]
    assert_rows_equal(
        run_batch(next_exposures, [conversion("K2", 30)]), [("K1", "newer")]
    )
    buffered_df = schema.table(f"{touches.DECISIONS_TABLE}__held")
    assert buffered_df.filter("exposure_id = 'older'").isEmpty()
    for _ in range(2):
        assert_rows_equal(
            decisions.close(), [("K1", "newer", "C1", 1.0), ("K2", None, None, 1.0)]
        )


def test_idle_source_delays_decisions_by_at_most_max_skew(spark, schema):
    decisions = touches.LastTouchDecisions(
        schema, make_small_star(spark).ads, max_skew=2 * DAY
    )
    exposure_stream = ManualStreamSource(schema, "exposures").deliver(
        exposure("only", 0)
    )
    conversion_stream = ManualStreamSource(schema, "conversions").deliver(
        conversion("K1", 1), conversion("K2", 5)
    )
    decisions.job(exposure_stream, conversion_stream).catch_up()
    assert_rows_equal(
        schema.table(touches.DECISIONS_TABLE), [("K1", "only", "C1", 1.0)]
    )
