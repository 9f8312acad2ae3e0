"""Join a stream of conversions to a stream of exposures.

Both streams are expected in arrival order. Only events whose event time is within the allowed
lateness of their arrival time are processed, which makes it safe to evict old events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adloom.functions.time import WEEK, epoch_micros, to_micros, micros_to_seconds
from adloom.operators.joins import key_hash, union_by_name
from adloom.operators.shards import SHARD_ROWS
from adloom.operators.touches import Touches
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.folders import JsonDocumentStore
from adloom.streaming.job import (
    ALLOWED_LATENESS,
    StreamJob,
    filter_on_time_events,
    pre_deduplicate,
    watermark_delay,
)

MATCHES_TABLE = "touch_matches"
DECISIONS_TABLE = "last_touch_decisions"

_MATCH_BUFFER_TABLE = f"{MATCHES_TABLE}{INTERNAL_SEPARATOR}held"
_DECISION_BUFFER_TABLE = f"{DECISIONS_TABLE}{INTERNAL_SEPARATOR}held"
_BEGINNING, _END = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SaltingConfig:
    """Salting settings that distribute a viewer's exposures across join keys.

    By default, a viewer has ``salts`` keys per lookback window. For a hot viewer, whose ``key_hash``
    is in ``busy``, the window is split into ``busy_periods`` periods of ``busy_salts`` keys each.
    """

    salts: int = 2
    busy: Sequence[int] = ()
    busy_periods: int = 7
    busy_salts: int = 64

    def for_viewer(self, default_value: int, busy_value: int) -> Column:
        """Return ``busy_value`` if the row's ``viewer_id`` is a hot key, else ``default_value``."""
        return F.when(
            key_hash(["viewer_id"]).isin(list(self.busy)), busy_value
        ).otherwise(default_value)


def match_touches(
    schema: Schema,
    exposures: DataFrame,
    conversions: DataFrame,
    lookback: timedelta = WEEK,
    lateness: timedelta = ALLOWED_LATENESS,
    spread: SaltingConfig = SaltingConfig(),
) -> StreamJob:
    """Append every pair of a conversion and an earlier exposure as soon as both have arrived.

    Streaming state is used only for deduplication. Recent events are buffered in a table and matched
    with a batch join, because a stream-stream join would read and write its state several times per
    exposure. On restart, the stream reuses the ``spread`` from its first run and rejects a different
    lookback, since the events needed for it may already have been evicted.
    """
    config_store = JsonDocumentStore(schema.spark, f"{schema.location}/_streams")
    if not (initial_config := config_store.read(MATCHES_TABLE)):
        initial_config = {"spread": asdict(spread), "lookback": to_micros(lookback)}
        config_store.write(MATCHES_TABLE, initial_config)
    if initial_config["lookback"] != to_micros(lookback):
        raise ValueError(f"{MATCHES_TABLE} was begun with another lookback")
    spread = SaltingConfig(**initial_config["spread"])

    def deduplicate(
        events: DataFrame, key_col: str, time_col: str, *columns: str
    ) -> DataFrame:
        on_time_df = filter_on_time_events(
            events.filter(F.col("viewer_id").isNotNull()), lateness
        )
        return (
            pre_deduplicate(on_time_df.select(key_col, "viewer_id", "at", *columns))
            .withColumn(time_col, F.timestamp_micros("at"))
            .withWatermark(time_col, watermark_delay(lateness))
            .dropDuplicates([key_col, time_col])
            .drop(time_col)
        )

    def get_retention_cutoff(batch_stats: Sequence[Row]) -> int:
        """No event before this can match one that arrives after those of the spans."""
        slower_stream_time = min(
            max(
                (row.at for row in batch_stats if row.shown == is_exposure),
                default=_BEGINNING,
            )
            for is_exposure in (True, False)
        )
        return max(slower_stream_time - to_micros(2 * lateness + lookback), _BEGINNING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> bool:
        tagged_df = batch_df.withColumn("number", F.lit(batch_id).cast("bigint"))
        appended = schema.append(_MATCH_BUFFER_TABLE, tagged_df, batch_id)
        buffer_df = schema.table(_MATCH_BUFFER_TABLE)
        agg_exprs = F.max("at").alias("at"), F.count("*").alias("events")
        batch_stats = buffer_df.groupBy("number", "shown").agg(*agg_exprs).collect()
        cutoff = get_retention_cutoff(
            [row for row in batch_stats if row.number < batch_id]
        )
        num_partitions = max(
            sum(row.events for row in batch_stats if row.at >= cutoff) // SHARD_ROWS,
            int(batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        pairs_df = _join_new_pairs(
            buffer_df.filter(F.col("at") >= cutoff),
            batch_id,
            lookback,
            spread,
            num_partitions,
        )
        schema.append(MATCHES_TABLE, pairs_df, batch_id)
        cutoff = get_retention_cutoff(batch_stats)
        retained_batch_ids = (row.number for row in batch_stats if row.at >= cutoff)
        schema.forget(
            _MATCH_BUFFER_TABLE,
            through=min(retained_batch_ids, default=batch_id + 1) - 1,
        )
        return appended

    exposures_df = deduplicate(
        exposures, "exposure_id", "shown_time", "ad_id"
    ).withColumn("shown", F.lit(True))
    conversions_df = deduplicate(conversions, "conversion_id", "converted_time")
    events = union_by_name(
        [exposures_df, conversions_df.withColumn("shown", F.lit(False))]
    )
    return StreamJob(schema, MATCHES_TABLE, events, process_batch)


def _join_new_pairs(
    events: DataFrame,
    batch_id: int,
    lookback: timedelta,
    spread: SaltingConfig,
    num_partitions: int,
) -> DataFrame:
    """Return the exposure-conversion pairs whose last-arriving event is in batch ``batch_id``.

    Each exposure is assigned one period and one salt. Each conversion is replicated across all
    salts of every period that its lookback window overlaps.
    """
    event_time = F.col("at")
    lookback_micros = to_micros(lookback)
    join_keys = ["viewer_id", "period", "salt"]
    period_micros = spread.for_viewer(
        lookback_micros, max(lookback_micros // spread.busy_periods, 1)
    ).cast("bigint")
    num_salts = spread.for_viewer(spread.salts, spread.busy_salts)
    period, first_period = (
        ts - F.pmod(ts, period_micros)
        for ts in (event_time, event_time - lookback_micros)
    )
    is_new = F.col("number") == batch_id
    exposures_df = (
        events.filter("shown")
        .withColumns(
            {"period": period, "salt": F.pmod(F.hash("exposure_id"), num_salts)}
        )
        .select(
            *join_keys,
            "exposure_id",
            "ad_id",
            event_time.alias("shown_at"),
            is_new.alias("newly_shown"),
        )
    )
    conversions_df = (
        events.filter(~F.col("shown"))
        .withColumn(
            "period", F.explode(F.sequence(first_period, period, period_micros))
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .select(*join_keys, "conversion_id", "at", "number")
    )
    lag = event_time - F.col("shown_at")
    return (
        exposures_df.repartition(num_partitions, *join_keys)
        .join(
            conversions_df.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .filter(lag.between(0, lookback_micros) & (is_new | F.col("newly_shown")))
        .withColumn("seconds_before", micros_to_seconds(lag))
        .select("conversion_id", "exposure_id", "viewer_id", "ad_id", "seconds_before")
    )


@dataclass(frozen=True, eq=False)
class LastTouchDecisions:
    """Emit one final last-touch decision per conversion once no earlier exposure can arrive.

    Recent events are buffered in a table, and conversions behind the watermark are attributed by
    the batch operator, which handles hot viewers that per-viewer streaming state could not.

    The watermark follows the slower input. If ``max_skew`` is set, an input that lags the other by
    more than that is treated as idle, so decisions continue and buffered events are evicted.
    """

    schema: Schema
    ads: DataFrame
    lookback: timedelta = WEEK
    lateness: timedelta = ALLOWED_LATENESS
    max_skew: timedelta | None = None

    def job(self, exposures: DataFrame, conversions: DataFrame) -> StreamJob:
        """Build the streaming job that appends decisions as the slower input advances."""
        common_cols = ("viewer_id", "timestamp", "received_at")
        exposures_df = exposures.select("exposure_id", "ad_id", *common_cols)
        conversions_df = conversions.select(
            "conversion_id", "conversion_type", "value", *common_cols
        )
        events = filter_on_time_events(
            union_by_name([exposures_df, conversions_df]), self.lateness
        )
        return StreamJob(self.schema, DECISIONS_TABLE, events, self._advance)

    def close(self) -> DataFrame:
        """Mark both streams as ended, attribute pending conversions, and return all decisions."""
        table_definition = self.schema.definition(DECISIONS_TABLE)
        if self._frontier() < _END:
            self._decide(_END, table_definition.version + 1)
        return self.schema.table(DECISIONS_TABLE)

    def _frontier(self) -> int:
        """Return the event-time watermark before which all conversions have been attributed."""
        return self.schema.definition(DECISIONS_TABLE).notes.get("frontier", _BEGINNING)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self._frontier()
        if watermark == _END:
            raise RuntimeError("events arrived after the streams were declared ended")
        self.schema.append(
            _DECISION_BUFFER_TABLE,
            batch_df.withColumn("number", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        batch_stats = (
            self.schema.table(_DECISION_BUFFER_TABLE)
            .groupBy("number", F.col("exposure_id").isNotNull().alias("shown"))
            .agg(
                F.max("at").alias("at"),
                epoch_micros(F.max("received_at")).alias("received"),
            )
            .collect()
        )
        slower_stream_time, faster_stream_time = sorted(
            max(
                (row.received for row in batch_stats if row.shown == is_exposure),
                default=_BEGINNING,
            )
            for is_exposure in (True, False)
        )
        if self.max_skew is not None:
            slower_stream_time = max(
                slower_stream_time, faster_stream_time - to_micros(self.max_skew)
            )
        watermark = max(watermark, slower_stream_time - to_micros(self.lateness))
        self._decide(watermark, batch_id)
        retained_batch_ids = (
            row.number
            for row in batch_stats
            if row.at >= watermark - to_micros(self.lookback)
        )
        self.schema.forget(
            _DECISION_BUFFER_TABLE,
            through=min(retained_batch_ids, default=batch_id + 1) - 1,
        )

    def _decide(self, watermark: int, batch_id: int) -> None:
        buffer_df = self.schema.table(_DECISION_BUFFER_TABLE)
        event_time = F.col("at")
        prev_watermark = self._frontier()
        conversions_df = buffer_df.filter(
            F.col("conversion_id").isNotNull()
            & (event_time >= prev_watermark)
            & (event_time < watermark)
        )
        exposures_df = buffer_df.filter(
            F.col("exposure_id").isNotNull()
            & (event_time + to_micros(self.lookback) >= prev_watermark)
        )
        last_touch_df = Touches(
            conversions_df, exposures_df, self.ads, self.lookback
        ).last()
        conversion_value = F.col("value").alias("conversion_value")
        decisions_df = last_touch_df.select(
            "conversion_id", "exposure_id", "campaign_id", conversion_value
        )
        self.schema.append(
            DECISIONS_TABLE, decisions_df, batch_id, notes={"frontier": watermark}
        )
