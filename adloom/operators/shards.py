"""Hash partitioning by key into shards whose size is independent of the table size.

A high-cardinality aggregation gains nothing from a map-side combine, yet holds a whole file split
in memory to attempt it. Spark also sizes post-shuffle partitions by compressed bytes, which can
put millions of narrow rows in one task. Shards are sized by row count instead, and their single
shuffle is reused by every later aggregation, join and window on the key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import key_hash

SHARD_ROWS = 400_000
_SAMPLE_SHARE = 0.01

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ShardPlan:
    """A table's shard count and, in ``busy``, the ``key_hash`` of hot keys that exceed a shard."""

    key: str
    count: int
    busy: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> ShardPlan:
        """Size the shards from a sample of non-null keys. Sampling affects only performance."""
        sample = df.select(key).dropna().sample(_SAMPLE_SHARE, seed=0)
        key_counts = sample.groupBy(key_hash([key]).alias("hash")).count()
        sample_rows_per_shard = SHARD_ROWS * _SAMPLE_SHARE
        hot_hashes_agg = F.collect_list(
            F.when(F.col("count") > sample_rows_per_shard, F.col("hash"))
        )
        sample_size, hot_hashes = key_counts.agg(
            F.zeroifnull(F.sum("count")), hot_hashes_agg
        ).first()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            key,
            max(parallelism, int(sample_size / sample_rows_per_shard) + 1),
            hot_hashes,
        )

    @classmethod
    def of_lookup(cls, table: DataFrame, key: str) -> ShardPlan:
        """Plan the minimum number of shards for a lookup table with about one row per key."""
        return cls(key, table.count() // SHARD_ROWS + 1, [])

    def summarise(
        self, df: DataFrame, agg_fn: Transform, hot_key_agg_fn: Transform | None = None
    ) -> DataFrame:
        """Apply ``agg_fn`` to rows with a non-null key and return the result sharded by key.

        ``agg_fn`` must not aggregate across keys. Hot keys are aggregated before sharding, using
        ``hot_key_agg_fn`` if given, so only their aggregated rows are repartitioned by key.
        """
        df = df.filter(F.col(self.key).isNotNull())
        if not self.busy:
            return agg_fn(self.dealt(df))
        is_hot_key = key_hash([self.key]).isin(self.busy)
        non_hot_result = agg_fn(self.dealt(df.filter(~is_hot_key)))
        return self.dealt(
            non_hot_result.unionByName(
                (hot_key_agg_fn or agg_fn)(df.filter(is_hot_key))
            )
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by the shard key, with no special handling for hot keys."""
        return df.repartition(self.count, self.key)
