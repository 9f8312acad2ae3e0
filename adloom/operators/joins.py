"""Join and union helpers, including salted and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.session import is_auto_broadcast, is_broadcastable

# A key is hot if its count in the sample reaches the threshold. Only the hottest keys are salted;
# every other key holds under 1% of the rows and is left to adaptive query execution (AQE).
_SAMPLE_FRACTION = 0.01
_HOT_KEY_SAMPLE_THRESHOLD = 50
_MAX_SALTED_KEYS = 100


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread them across partitions.

    AQE detects skew by compressed size, so it misses heavily duplicated rows. This function finds
    hot keys by row count instead, sampling ``df`` or the cheaper proxy ``skewed_like``.
    Hot rows are salted with their partition id, which is stable across task retries, and the
    matching lookup rows are replicated for every salt value.

    The result equals a plain join. Salting is skipped if ``lookup`` can be auto-broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot_hashes = (
        []
        if is_auto_broadcast(lookup)
        else find_hot_key_hashes(skewed_like or df, keys)
    )
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    is_hot = key_hash(keys).isin(hot_hashes)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("salt", row_salt)
        .join(lookup.withColumn("salt", lookup_salts), [*keys, "salt"], how)
        .drop("salt")
    )


def join_broadcast_or_salted(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a stored table, using a broadcast join if its files are small, else a salted join."""
    if is_broadcastable(table):
        return df.join(F.broadcast(table), list(keys), how)
    return join_salted(df, table, keys, how, skewed_like)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on same-named key columns, treating nulls as equal."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``key_hash`` of each hot key in a sample of ``df``, most frequent first."""
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(key_hash(keys).alias("hash")).count()
    hot_keys = counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_keys.take(_MAX_SALTED_KEYS)]


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so equal int and bigint values have the same hash."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
