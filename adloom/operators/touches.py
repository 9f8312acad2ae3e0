"""Match conversions to their viewer's ad exposures within a lookback window.

A conversion's touches are its viewer's exposures in the ``lookback`` window ending at the
conversion, bounds inclusive, whose ad belongs to a campaign. They are ordered by time and then by
exposure id. Duplicate records count once.

Joining the two tables on the viewer would compare all of a viewer's conversions with all of their
exposures in one task. Instead, time is bucketed into periods as long as the lookback, so that a
conversion's touches span the start of its own period and the end of the previous one. Running
sums per viewer and period then cover all conversions at once. Rows with the same timestamp are
pre-aggregated, so a period holds at most a few rows per timestamp even for a hot viewer key.
Most exposures match no conversion and are filtered out first.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adloom.functions.time import (
    WEEK,
    epoch_micros,
    to_micros,
    floor_to_period,
    micros_to_seconds,
)
from adloom.operators.joins import join_salted, union_by_name
from adloom.operators.ordered import CUMULATIVE_FRAME, with_global_position
from adloom.session import broadcast_if_small

# Each exposure appears twice on the timeline at the same offset: as CURRENT in its own period and
# as CARRIED in the next. A conversion's touches are the current exposures that sort before it and
# the carried exposures that sort after it.
_CURRENT, _CONVERSION, _CARRIED = range(3)

_INSTANT_KEYS = ["viewer_id", "at"]
_PERIOD_KEYS = ["viewer_id", "period"]
_ERA_KEYS = [*_PERIOD_KEYS, "era"]
_BLOCK_KEYS = ["viewer_id", "block"]

# Exposures are numbered in order and joined to conversions in blocks of at most this size.
BLOCK_SIZE = 256

# Scores double every half-life from the start of an era, a time bucket short enough to avoid
# overflowing a double. A touch a full era older than another has negligible relative weight.
_ERA_HALF_LIVES = 400


def build_conversion_periods(conversions: DataFrame, lookback: timedelta) -> DataFrame:
    """Return the ``last_conversion`` per viewer and period, and the next period's first conversion.

    These two values are enough to evaluate ``is_followed_by_conversion`` for every exposure in the
    period, so the join is many-to-one regardless of how often the viewer converts.
    """
    event_time = F.col("at")
    period = floor_to_period("at", lookback)
    return (
        conversions.select("viewer_id", epoch_micros("timestamp").alias("at"))
        .withColumn("period", F.explode(F.array(period, period - to_micros(lookback))))
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.max(F.when(F.col("period") == period, event_time)).alias(
                "last_conversion"
            ),
            F.min(F.when(F.col("period") < period, event_time)).alias(
                "next_conversion"
            ),
        )
    )


def is_followed_by_conversion(
    min_time_column: str, max_time_column: str, lookback: timedelta
) -> Column:
    """Check if any of a period's exposures matches a conversion, given their min and max times."""
    in_next_lookback = F.col("next_conversion") <= F.col(max_time_column) + to_micros(
        lookback
    )
    return (F.col("last_conversion") >= F.col(min_time_column)) | in_next_lookback


class Touches:
    """Aggregate or list the touches of each conversion."""

    def __init__(
        self,
        conversions: DataFrame,
        exposures: DataFrame,
        ads: DataFrame,
        lookback: timedelta = WEEK,
        block_size: int = BLOCK_SIZE,
    ):
        event_time = epoch_micros("timestamp").alias("at")
        self._period = floor_to_period("at", lookback)
        self._width = to_micros(lookback)
        self._block_size = block_size
        self._conversions = conversions.select(
            "conversion_id", "viewer_id", event_time, "conversion_type", "value"
        ).distinct()
        self._conversion_instants = conversions.select(
            "viewer_id", event_time
        ).distinct()
        exposure_events = exposures.select(
            "exposure_id", "viewer_id", "ad_id", event_time
        )
        periods = build_conversion_periods(conversions, lookback)
        self._exposures = (
            join_salted(
                exposure_events.withColumn("period", self._period),
                periods,
                _PERIOD_KEYS,
            )
            .filter(is_followed_by_conversion("at", "at", lookback))
            .join(
                broadcast_if_small(ads.filter(F.col("campaign_id").isNotNull())),
                "ad_id",
            )
            .select("exposure_id", *_INSTANT_KEYS, "campaign_id", "ad_format")
        )

    def first(self) -> DataFrame:
        """Return each conversion with its earliest touch, using the same schema as ``last``."""
        return self._outermost(latest=False)

    def last(self) -> DataFrame:
        """Return each conversion with the ``exposure_id``, ``campaign_id`` and ``micros_before``
        of its latest touch, or nulls if it has no touches."""
        return self._outermost(latest=True)

    def shares(self, half_life: timedelta | None = None) -> DataFrame:
        """Split conversion credit across touches, equally or with ``half_life`` time decay.

        Returns exposure credit, to be summed by ``campaign_id``. One window pass totals the scores
        in each conversion's lookback. A second, in the opposite direction, totals for each
        exposure the credit per unit of score from its matching conversions.
        """
        deduplicated = self._exposures.drop("ad_format").distinct()
        exposure_counts = deduplicated.groupBy(*_INSTANT_KEYS, "campaign_id").agg(
            F.count("*").alias("exposures")
        )
        score = F.col("exposures") * self._score(half_life)

        def allocate_credit(metric: str) -> Column:
            rate = F.sum(F.try_divide(metric, "total_score"))
            total_rate = F.when(
                _has_role(_CURRENT), rate.over(_following_window())
            ).otherwise(rate.over(_preceding_window()))
            return score * F.zeroifnull(total_rate)

        return (
            self._in_eras(self._timeline(exposure_counts, self._converted()), half_life)
            .withColumn("total_score", _sum_over_touches(score))
            .withColumns(
                {
                    "credited_conversions": allocate_credit("conversions"),
                    "credited_value": allocate_credit("value"),
                }
            )
            .filter(~_has_role(_CONVERSION))
            .select("campaign_id", "credited_conversions", "credited_value")
        )

    def pairs(self, half_life: timedelta | None = None) -> DataFrame:
        """Return one numbered row per conversion and touch, with the ``weight`` used by ``shares``.

        A conversion's touches are a range of numbered exposures. It is joined only to the blocks
        in that range, so the work scales with the output size and is evenly distributed, and the
        pairs need no further shuffle or sort.
        """
        ranges, numbered_exposures = self._ranges(
            self._conversion_instants, "campaign_id", half_life
        )
        conversion_blocks = (
            self._conversions.select("conversion_id", *_INSTANT_KEYS)
            .join(ranges, _INSTANT_KEYS)
            .withColumnRenamed("at", "converted_at")
            .withColumn("block", F.explode(self._blocks_of_range()))
        )
        touch_number = F.col("position") - F.col("first_position") + 1
        return (
            conversion_blocks.join(numbered_exposures, _BLOCK_KEYS)
            .filter(touch_number.between(1, F.col("touch_count")))
            .select(
                "conversion_id",
                "exposure_id",
                "viewer_id",
                "campaign_id",
                micros_to_seconds(F.col("converted_at") - F.col("at")).alias(
                    "seconds_before"
                ),
                touch_number.alias("touch_number"),
                "touch_count",
                (self._score(half_life) / F.col("total_score")).alias("weight"),
            )
        )

    def format_paths(self) -> DataFrame:
        """Build the ad format paths leading to conversions, collapsing consecutive duplicates.

        Returns ``format_path`` and ``touch_count`` with their ``conversions`` and ``value``, to be
        summed by path. Conversions with the same touches share one path, and each block's segment
        is collapsed before concatenation, so no task holds much more than a final path.
        """
        ranges, numbered_exposures = self._ranges(self._converted(), "ad_format")
        format_entry = F.struct(
            "position", F.coalesce("ad_format", F.lit("unknown")).alias("format")
        )
        blocks = numbered_exposures.groupBy(*_BLOCK_KEYS).agg(
            F.min("position").alias("block_start"),
            F.sort_array(F.collect_list(format_entry))["format"].alias("formats"),
        )
        range_keys = ["viewer_id", "first_position", "touch_count"]
        range_offset = F.col("first_position") - F.col("block_start")
        start = F.greatest(range_offset, F.lit(0))
        end = F.least(range_offset + F.col("touch_count"), F.size("formats"))
        segment = F.slice("formats", (start + 1).cast("int"), (end - start).cast("int"))
        segment_entry = F.when(F.col("block").isNotNull(), F.struct("block", "piece"))
        return (
            ranges.groupBy(*range_keys)
            .agg(
                F.sum("conversions").alias("conversions"), F.sum("value").alias("value")
            )
            .withColumn("block", F.explode_outer(self._blocks_of_range()))
            .join(blocks, _BLOCK_KEYS, "left")
            .withColumn("piece", segment)
            .withColumn("piece", _drop_consecutive_duplicates("piece"))
            .groupBy(*range_keys, "conversions", "value")
            .agg(
                F.flatten(F.sort_array(F.collect_list(segment_entry))["piece"]).alias(
                    "path"
                )
            )
            .select(
                F.array_join(_drop_consecutive_duplicates("path"), ">").alias(
                    "format_path"
                ),
                "touch_count",
                "conversions",
                "value",
            )
        )

    def _outermost(self, latest: bool) -> DataFrame:
        """Find each conversion's first or last touch with an as-of lookup in its two periods."""
        agg_fn, sort_order = (F.max, F.asc) if latest else (F.min, F.desc)
        event_time = F.col("at")
        converted_at = F.col("converted_at")
        exposure_events = (
            self._exposures.groupBy(*_INSTANT_KEYS)
            .agg(agg_fn(F.struct("exposure_id", "campaign_id")).alias("ad"))
            .withColumn("period", self._period)
        )
        probes = self._conversion_instants.select(
            "viewer_id",
            event_time.alias("converted_at"),
            (event_time if latest else event_time - self._width).alias("at"),
            F.explode(F.array(self._period - self._width, self._period)).alias(
                "period"
            ),
        )
        is_probe = F.col("ad").isNull()
        window = (
            Window.partitionBy(*_PERIOD_KEYS)
            .orderBy(sort_order("at"), is_probe)
            .rowsBetween(*CUMULATIVE_FRAME)
        )
        nearest_touch = F.last(
            F.when(~is_probe, F.struct("at", "ad")), ignorenulls=True
        ).over(window)
        matched_touches = (
            union_by_name([exposure_events, probes])
            .withColumn("touch", nearest_touch)
            .filter(F.col("touch.at").between(converted_at - self._width, converted_at))
            .groupBy("viewer_id", converted_at.alias("at"))
            .agg(agg_fn("touch").alias("touch"))
        )
        return self._conversions.join(matched_touches, _INSTANT_KEYS, "left").select(
            "conversion_id",
            "conversion_type",
            "value",
            "touch.ad.*",
            (event_time - F.col("touch.at")).alias("micros_before"),
        )

    def _converted(self) -> DataFrame:
        return self._conversions.groupBy(*_INSTANT_KEYS).agg(
            F.count("*").alias("conversions"),
            F.sum(F.zeroifnull("value")).alias("value"),
        )

    def _timeline(
        self, exposure_counts: DataFrame, conversions: DataFrame
    ) -> DataFrame:
        exposures = exposure_counts.withColumn(
            "role", F.explode(F.lit([_CURRENT, _CARRIED]))
        )
        return (
            union_by_name(
                [exposures, conversions.withColumn("role", F.lit(_CONVERSION))]
            )
            .withColumn("offset", F.col("at") - self._period)
            .withColumn(
                "period",
                self._period + F.when(_has_role(_CARRIED), self._width).otherwise(0),
            )
            .withColumn("era", F.col("period"))
        )

    def _in_eras(self, timeline: DataFrame, half_life: timedelta | None) -> DataFrame:
        """Split periods spanning too many half-lives into eras; other periods are a single era.

        A conversion is assigned to its last touch's era, and an exposure to its own and the next.
        """
        if half_life is None or to_micros(half_life) * _ERA_HALF_LIVES >= self._width:
            return timeline
        era_length = half_life * _ERA_HALF_LIVES
        era_start = floor_to_period("at", era_length)
        exposure_eras = F.array(era_start, era_start + to_micros(era_length))
        eras = F.when(_has_role(_CONVERSION), F.array("last_era")).otherwise(
            exposure_eras
        )
        last_era = F.greatest(*_aggregate_over_touches(F.max, era_start))
        return timeline.withColumn("last_era", last_era).withColumn(
            "era", F.explode(eras)
        )

    def _ranges(
        self,
        conversions: DataFrame,
        extra_column: str,
        half_life: timedelta | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Number the exposures by viewer and time, and compute the contiguous range of touches
        (``first_position`` and ``touch_count``) for each viewer and conversion timestamp.
        """
        sort_keys = [*_INSTANT_KEYS, "exposure_id"]
        count = F.col("exposures")
        numbered_exposures = with_global_position(
            self._exposures.select(*sort_keys, extra_column).distinct(), sort_keys
        )
        exposure_counts = numbered_exposures.groupBy(*_INSTANT_KEYS).agg(
            F.count("*").alias("exposures"), F.min("position").alias("position")
        )
        range_columns = {
            "first_position": F.least(
                *_aggregate_over_touches(F.min, F.col("position"))
            ),
            "touch_count": _sum_over_touches(count),
        }
        ranges = (
            self._in_eras(
                self._timeline(exposure_counts, conversions).withColumns(range_columns),
                half_life,
            )
            .withColumn(
                "total_score", _sum_over_touches(count * self._score(half_life))
            )
            .filter(_has_role(_CONVERSION))
            .select(*conversions.columns, "era", *range_columns, "total_score")
        )
        return ranges, numbered_exposures.withColumn(
            "block", self._block_of(F.col("position"))
        )

    def _block_of(self, position: Column) -> Column:
        return F.call_function("div", position, F.lit(self._block_size))

    def _blocks_of_range(self) -> Column:
        first = F.col("first_position")
        count = F.col("touch_count")
        last = first + count - 1
        return F.when(
            count > 0, F.sequence(self._block_of(first), self._block_of(last))
        )

    def _score(self, half_life: timedelta | None) -> Column:
        """Return the time-decay score relative to the era start, which cancels out in weights."""
        if half_life is None:
            return F.lit(1.0)
        if to_micros(half_life) <= 0:
            raise ValueError(f"half-lives must be longer than zero, got {half_life}")
        return F.pow(2.0, (F.col("at") - F.col("era")) / to_micros(half_life))


def _has_role(role: int) -> Column:
    return F.col("role") == role


def _preceding_window() -> WindowSpec:
    return (
        Window.partitionBy(*_ERA_KEYS)
        .orderBy("offset", "role")
        .rowsBetween(*CUMULATIVE_FRAME)
    )


def _following_window() -> WindowSpec:
    # Sort descending because Spark recomputes an UNBOUNDED FOLLOWING frame for every row.
    descending_window = Window.partitionBy(*_ERA_KEYS).orderBy(
        F.desc("offset"), F.desc("role")
    )
    return descending_window.rowsBetween(*CUMULATIVE_FRAME)


def _aggregate_over_touches(
    agg_fn: Callable[[Column], Column], value: Column
) -> tuple[Column, Column]:
    """Aggregate a conversion's touches separately for its own period and the previous one."""
    return (
        agg_fn(F.when(_has_role(_CURRENT), value)).over(_preceding_window()),
        agg_fn(F.when(_has_role(_CARRIED), value)).over(_following_window()),
    )


def _sum_over_touches(value: Column) -> Column:
    current, carried = _aggregate_over_touches(F.sum, value)
    return F.zeroifnull(current) + F.zeroifnull(carried)


def _drop_consecutive_duplicates(array_column: str) -> Column:
    return F.filter(
        array_column, lambda item, i: ~item.eqNullSafe(F.get(array_column, i - 1))
    )
