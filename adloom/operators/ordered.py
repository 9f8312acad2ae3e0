"""Skew-resistant operations on time-ordered rows per key.

A window partitioned by viewer sorts all of that viewer's rows in one task, and a shared device
can account for a third of a table. These operators first work within short time buckets or range
partitions, which are distributed across the cluster, and then combine a summary of each.

Timestamps are microseconds in a column named ``at``; null is treated as the earliest time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.time import DAY, floor_to_period
from adloom.operators.joins import union_by_name
from adloom.session import checkpoint

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return df.groupBy(*key).agg(latest).select(*key, "newest.*").select(*df.columns)


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a zero-based global row number. ``order_by`` must have no ties.

    Rows are sorted into balanced range partitions and numbered within each. Numbers are then offset
    by the row count of the preceding partitions, using a lookup with one row per partition.
    """
    id_exprs = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_exprs))
    partition_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = (
        sorted_df.groupBy("part")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select("part", (partition_start - F.col("first")).alias("shift"))
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return sorted_df.join(F.broadcast(offsets), "part").select(*df.columns, position)


def with_lag_or_lead(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    key: str,
    ties: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add ``output_col``: ``value`` from the key's previous row, or next row if ``following``.

    Equivalent to ``lag`` (or ``lead``) partitioned by ``key`` and ordered by ``at`` and ``ties``.
    Rows are numbered globally and self-joined on adjacent positions, so a hot key is spread across
    tasks even if all its rows have the same timestamp.
    """
    numbered = with_global_position(df, [key, "at", *ties])
    target_position = (F.col("position") + (-1 if following else 1)).alias("position")
    shifted = numbered.select(key, target_position, value).toDF(
        key, "position", output_col
    )
    return numbered.join(shifted, [key, "position"], "left").select(
        *df.columns, output_col
    )


def count_by_state(
    events: DataFrame, states: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Count events per ``key``, ``by`` and the state in effect at event time (an as-of join).

    ``states`` holds a non-null ``state`` per key and ``at``, effective from that timestamp. The
    result has the key, ``by``, ``state`` (null before the first state) and ``events``, and may have
    multiple rows per group. Events are counted per timestamp and matched within daily buckets;
    those before a day's first state change are forward-filled from an earlier day's final state.
    """
    is_event = F.col("is_event")
    day_window = Window.partitionBy(key, "slot").orderBy("at", is_event)
    last_state = F.last("state", ignorenulls=True)
    day_state = F.when(
        is_event, last_state.over(day_window.rowsBetween(*CUMULATIVE_FRAME))
    ).otherwise(last_state.over(day_window.rowsBetween(*UNBOUNDED_FRAME)))
    matched_day = F.when(is_event & F.col("state").isNotNull(), F.col("slot"))
    fill_window = Window.partitionBy(key, matched_day).orderBy("slot", is_event.desc())
    final_state = F.when(~is_event, F.col("state"))
    filled_state = F.last(final_state, ignorenulls=True).over(
        fill_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    event_counts = events.groupBy(key, "at", *by).agg(F.count("*").alias("events"))
    return (
        union_by_name([event_counts, states.select(key, "at", "state")])
        .withColumns(
            {"is_event": F.col("state").isNull(), "slot": floor_to_period("at", DAY)}
        )
        .withColumn("state", day_state)
        .groupBy(key, "slot", "is_event", "state", *by)
        .agg(F.sum("events").alias("events"))
        .withColumn("state", F.coalesce("state", filled_state))
        .filter(is_event)
        .select(key, *by, "state", "events")
    )
