"""Shared support for streaming jobs: checkpointing, idempotent sinks and event-time handling.

Every sink uses the micro-batch ID as the version it writes. An already committed batch is
therefore skipped when retried after a failure, and no rows are lost or duplicated.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.time import DAY, SECOND, epoch_micros, to_micros
from adloom.session import default_settings, is_local
from adloom.sources.catalog import Schema

ALLOWED_LATENESS = DAY

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_CLUSTER_STATE_PARTITIONS = 200
_query_start_lock = threading.Lock()


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame and its sink, checkpointed under the target schema's location."""

    schema: Schema
    name: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], object]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime="1 minute"``."""
        checkpoint_dir = f"{self.schema.location}/checkpoints/{self.name}"
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.foreachBatch(self._write)
        writer = writer.option("checkpointLocation", checkpoint_dir)
        # A streaming query copies the session configuration when it starts.
        default_conf = _default_stream_conf(
            spark, keeps_running=not trigger.get("availableNow")
        )
        with _query_start_lock, default_settings(spark, default_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamingQuery:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances if the batch is evaluated, so force it if the sink skips it.
        if self.write_batch(batch_df, batch_id) is False:
            batch_df.write.format("noop").mode("append").save()


def filter_on_time_events(events_df: DataFrame, lateness: timedelta) -> DataFrame:
    """Keep events timestamped within ``lateness`` of their arrival, adding event time as ``at``.

    Filtering per row instead of relying on the watermark makes results independent of
    micro-batch boundaries.
    """
    delay = F.abs(F.col("received_at") - F.col("timestamp"))
    return events_df.filter(delay <= F.lit(lateness)).withColumn(
        "at", epoch_micros("timestamp")
    )


def pre_deduplicate(events_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before a streaming ``dropDuplicates``.

    That operator has no map-side deduplication, so it would shuffle every copy of a repeatedly
    redelivered row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return events_df.mapInArrow(deduplicate_batches, events_df.schema)


def watermark_delay(lateness: timedelta, slack: timedelta = SECOND) -> str:
    """Return a watermark delay that never drops an on-time event.

    ``lateness`` is doubled because one event may be that early and the next that late.
    """
    return f"{to_micros(2 * lateness + slack)} microseconds"


def _default_stream_conf(spark: SparkSession, keeps_running: bool) -> dict[str, str]:
    # State is never repartitioned, and a cluster may still be small when a stream first starts.
    min_partitions = 1 if is_local(spark) else _CLUSTER_STATE_PARTITIONS
    return {
        # RocksDB spills to disk, so state can grow beyond the heap.
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # A changelog is fast to upload, but every restart would replay all of its writes, including
        # those for evicted rows. Short-lived queries checkpoint a state snapshot instead.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
        # Tracking the number of state rows would add a lookup to every write.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(
            max(spark.sparkContext.defaultParallelism, min_partitions)
        ),
        # No output waits on the watermark, so state eviction can wait for the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
