"""Compact the small files created by appends to a partitioned table.

Rows keep their original batch number, so every version stays readable and committed batches stay
committed. The compacted files become visible atomically, and partitions that need no compaction
are not read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.joins import join_null_safe, join_broadcast_or_salted
from adloom.operators.ordered import CUMULATIVE_FRAME
from adloom.session import default_settings, create_literal_df
from adloom.sources.catalog import Schema
from adloom.sources.definitions import BATCH_COLUMN
from adloom.sources.scratch import materialize_to_parquet

TARGET_FILE_BYTES = 128 * 2**20

# Each scan adds planning overhead, so dedicated scans are limited to this many output files of at
# least this size. Neither value affects the results.
_MOST_SCANS = 512
_OWN_SCAN_BYTES = 2**18
# Spark would otherwise run a union of single partitions as a single task.
_SEPARATE_TASKS = {"spark.sql.unionOutputPartitioning": "false"}
_LABEL = "partition_label"


def list_data_files(schema: Schema, name: str) -> DataFrame:
    """Return the partition values, ``file_path`` and ``file_size`` of every non-empty data file."""
    partition_by = schema.definition(name).storage.partition_by
    df = schema.files(name, "_metadata.file_path", "_metadata.file_size")
    return df.select(*partition_by, "file_path", "file_size").distinct()


def compact(schema: Schema, name: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact files to about ``target_bytes`` and return the number of partitions rewritten."""
    partition_by = schema.definition(name).storage.partition_by
    if not partition_by or target_bytes < 1:
        raise ValueError(
            f"cannot compact {name} to {target_bytes} bytes without partitions"
        )
    partition_window = Window.partitionBy(*partition_by)
    cumulative_window = partition_window.orderBy("file_size", "file_path").rowsBetween(
        *CUMULATIVE_FRAME
    )
    byte_offset = F.sum("file_size").over(cumulative_window) - F.col("file_size")
    output_file_count = F.size(F.collect_set("merged_file").over(partition_window))
    plan = materialize_to_parquet(
        list_data_files(schema, name)
        .withColumn("merged_file", F.floor(byte_offset / target_bytes))
        .withColumn("gains", output_file_count < F.count("*").over(partition_window))
        .filter("gains")
    )
    partition_label = F.to_json(F.struct(*partition_by))
    partitions_to_compact = join_null_safe(
        schema.partitions(name, "partition"), plan, partition_by, "left_semi"
    )
    labels_by_partition = dict(
        partitions_to_compact.select("partition", partition_label).collect()
    )
    if labels_by_partition:
        df = schema.files(name, BATCH_COLUMN, "_metadata.file_path").withColumn(
            _LABEL, partition_label
        )
        compacted_df = _merged(
            df, plan.withColumn(_LABEL, partition_label), partition_by
        )
        with default_settings(schema.spark, _SEPARATE_TASKS):
            schema.rewrite(name, compacted_df, only=labels_by_partition)
    return len(labels_by_partition)


def _merged(df: DataFrame, plan: DataFrame, partition_by: list[str]) -> DataFrame:
    """Return the planned files' rows, partitioned so each output file is written by one task.

    Large output files get a dedicated scan of their input files. The remaining rows are shuffled.
    """
    large_files = (
        plan.groupBy(_LABEL, "merged_file")
        .agg(
            F.sum("file_size").alias("bytes"),
            F.collect_list("file_path").alias("paths"),
        )
        .filter(F.col("bytes") >= _OWN_SCAN_BYTES)
        .orderBy(F.desc("bytes"))
        .take(_MOST_SCANS)
    )
    dfs = [
        df.filter((F.col(_LABEL) == label) & F.col("file_path").isin(paths)).coalesce(1)
        for label, _, _, paths in large_files
    ]
    key_schema = f"{_LABEL} string, merged_file bigint"
    scanned_keys = create_literal_df(
        plan.sparkSession, (file[:2] for file in large_files), key_schema
    )
    remaining_plan = (
        materialize_to_parquet(
            plan.join(scanned_keys, scanned_keys.columns, "left_anti")
        )
        if large_files
        else plan
    )
    if labels := [
        label for (label,) in remaining_plan.select(_LABEL).distinct().collect()
    ]:
        file_mapping = remaining_plan.select("file_path", "merged_file")
        assigned_df = join_broadcast_or_salted(
            df.filter(F.col(_LABEL).isin(labels)), file_mapping, ["file_path"]
        )
        dfs.append(
            assigned_df.repartition(*partition_by, "merged_file").select(*df.columns)
        )
    return _tree_union(dfs)


def _tree_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree so that each plan is analysed only a few times."""
    mid = len(dfs) // 2
    return _tree_union(dfs[:mid]).union(_tree_union(dfs[mid:])) if mid else dfs[0]
