"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.session import default_settings, shared_folder
from adloom.sources.folders import Folder

# Shuffle files are no longer needed once the result is written. Without this setting, Spark keeps
# them until the next garbage collection, whose timing is unpredictable.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its URI."""
    folder = Folder.new(spark, shared_folder(spark), "scratch-")
    folder.delete_on_exit()
    return folder.address


def materialize_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` to temporary Parquet files and read it back.

    Unlike a checkpoint, the result supports column and partition pruning, and has size statistics
    that downstream joins use to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)
