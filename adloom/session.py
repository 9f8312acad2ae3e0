"""Spark session configuration and helpers that depend on the cluster setup."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only tune performance and resource usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For partitioned writes that do not repartition first, where each task sorts its entire input.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# Broadcast thresholds for in-memory size and compressed file size, respectively.
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_FILE_BYTES = 8 * 2**20

_folder_init_lock = threading.Lock()


def build_session(
    app_name: str = "adloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Whether everything runs in one process on one machine."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def require_shared_storage(spark: SparkSession, location: str) -> None:
    """Raise if running on a cluster and ``location`` is on node-local storage.

    A local path is accepted only if the checkpoint directory is also a local path, which implies a
    shared mount. Spark's default warehouse in the working directory is never accepted.
    """
    uri = urlparse(location)
    if is_local(spark) or uri.scheme not in ("", "file"):
        return
    has_mount = urlparse(shared_folder(spark)).scheme in ("", "file")
    if not has_mount or Path(uri.path).is_relative_to(Path.cwd() / "spark-warehouse"):
        raise RuntimeError(f"{location} is on one machine; set spark.sql.warehouse.dir")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_init_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="adloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def prepare_join_lookup(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a derived table and hint a broadcast join if it is small, else sort-merge.

    Spark cannot estimate the size of a join or aggregate result, and would shuffle the large
    side of the join before finding out that the other side was small.
    """
    rows = checkpoint(rows)
    row_bytes = sum(
        8 + F.zeroifnull(F.octet_length(rows[c].cast("string"))) for c in rows.columns
    )
    total_bytes = rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(rows) if total_bytes <= max_bytes else rows.hint("merge")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast, based on its file size."""
    return _estimate_size_bytes(rows) <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table if its files are small; otherwise let Spark plan the join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
