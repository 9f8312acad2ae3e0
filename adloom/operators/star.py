"""Star schema of exposures, viewers, ads and campaigns, and the fact rows built from it.

A fact row is an exposure whose viewer, ad and ad's campaign all exist.

Ads and campaigns are broadcast while their files are small. Viewers grow with the exposures and
must be shuffled, so reports pre-aggregate exposures per viewer, in shards of bounded size, before
the join. This reduces a hot viewer key to a few rows. Where every exposure is needed, hot keys
are salted instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import join_salted, key_hash
from adloom.operators.shards import ShardPlan
from adloom.session import broadcast_if_small
from adloom.sources.files import TableSource

STAR_TABLES = ("exposures", "viewers", "ads", "campaigns")

FACT_TABLE = "campaign_raw"
FACT_PARTITIONS = ("campaign_id", "exposure_year")
FACT_COLUMNS = (
    "campaign_id",
    "ad_id",
    "viewer_id",
    "exposure_id",
    "exposure_timestamp",
    "device_type",
    "content",
    "age",
    "gender",
    "location",
    "ad_format",
    "ad_duration",
    "advertiser",
    "campaign_start_date",
    "campaign_end_date",
    "budget",
)
_COLUMN_RENAMES = {
    "timestamp": "exposure_timestamp",
    "start_date": "campaign_start_date",
    "end_date": "campaign_end_date",
}


def exposure_year(timestamp_column: str = "timestamp") -> Column:
    """Return the fact table's year partition column, which is null for a null timestamp."""
    return F.year(timestamp_column).alias("exposure_year")


@dataclass(frozen=True, eq=False)
class StarSchema:
    """The four source tables of the fact table."""

    exposures: DataFrame
    viewers: DataFrame
    ads: DataFrame
    campaigns: DataFrame

    @classmethod
    def of(cls, source: TableSource) -> StarSchema:
        """Load the four tables from ``source`` by name."""
        return cls(*map(source.table, STAR_TABLES))

    def over(self, exposures: DataFrame) -> StarSchema:
        """Return a copy with the given exposures and the same dimension tables."""
        return replace(self, exposures=exposures)

    @cached_property
    def shards(self) -> ShardPlan:
        """The shard plan for partitioning these exposures by viewer."""
        plan = ShardPlan.of(self.exposures, "viewer_id")
        return replace(plan, count=max(plan.count, self._viewer_shards.count))

    @cached_property
    def _viewer_shards(self) -> ShardPlan:
        return ShardPlan.of_lookup(self.viewers, "viewer_id")

    def facts(
        self, *extra_columns: Column | str, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Return all fact rows, including duplicates, with ``extra_columns`` appended.

        If the exposures are expensive to compute, pass stored exposures as ``skewed_like`` to use
        for hot key detection.
        """
        viewer_exposures = join_salted(
            self.exposures, self.viewers, ["viewer_id"], skewed_like=skewed_like
        )
        return self.facts_from(viewer_exposures, *extra_columns)

    def facts_from(
        self, viewer_exposures: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        """Build fact rows from exposures that are already joined to their viewers."""
        return (
            viewer_exposures.join(broadcast_if_small(self.ads), "ad_id")
            .join(broadcast_if_small(self.campaigns), "campaign_id")
            .withColumns({new: F.col(old) for old, new in _COLUMN_RENAMES.items()})
            .select(*FACT_COLUMNS, *extra_columns)
        )

    def viewed_once(self) -> DataFrame:
        """Deduplicate exposures and left join viewer profiles, adding a ``has_viewer`` flag.

        Deduplication and the join share one shuffle. Rows with a hot or null viewer key are
        spread across all tasks instead, and their few profiles are broadcast.
        """
        is_null_or_hot = F.col("viewer_id").isNull() | key_hash(["viewer_id"]).isin(
            self.shards.busy
        )
        viewers = self.viewers.withColumn("has_viewer", F.lit(True))
        sharded_exposures = self.shards.dealt(
            self.exposures.filter(~is_null_or_hot)
        ).distinct()
        skewed_exposures = self.exposures.filter(is_null_or_hot).distinct()
        return (
            sharded_exposures.join(viewers, "viewer_id", "left")
            .union(
                skewed_exposures.join(
                    F.broadcast(viewers.filter(is_null_or_hot)), "viewer_id", "left"
                )
            )
            .fillna(False, ["has_viewer"])
        )

    def running_ads(self) -> DataFrame:
        """Return the ads whose campaign exists, with a broadcast hint if small enough."""
        return broadcast_if_small(
            self.ads.join(self.campaigns, "campaign_id", "left_semi")
        )

    def placed(self) -> DataFrame:
        """Join exposures to their ads, giving candidate fact rows before the viewer lookup."""
        valid_ads = self.running_ads()
        return self.exposures.filter(F.col("viewer_id").isNotNull()).join(
            valid_ads, "ad_id"
        )

    def placed_once(self, *columns: Column | str) -> DataFrame:
        """Select the exposure id, viewer id and ``columns`` from ``placed``, and deduplicate."""
        return self.placed().select("exposure_id", "viewer_id", *columns).distinct()

    def of_known_viewers(
        self, df: DataFrame, *profile: str, skewed: bool = False
    ) -> DataFrame:
        """Filter to rows whose viewer exists, adding the viewer's ``profile`` columns.

        Ids compress so well that Spark's file size estimate would broadcast millions of them, so
        a viewer table larger than one shard uses a shuffle hash join. If ``df`` may be ``skewed``
        by viewer, a sort-merge join is used instead, whose skewed partitions Spark can split.
        """
        viewers = self.viewers.select("viewer_id", *profile)
        plan = self._viewer_shards
        if plan.count > 1:
            sharded_viewers = plan.dealt(viewers).hint("shuffle_hash")
            viewers = viewers.hint("merge") if skewed else sharded_viewers
        return df.join(viewers, "viewer_id", "inner" if profile else "left_semi")

    def per_viewer(
        self, *keys: Column | str, once: bool = False, profile: tuple[str, ...] = ()
    ) -> DataFrame:
        """Count fact rows as ``exposures``, grouped by viewer and ``keys``.

        If ``once`` is set, exposures are deduplicated before counting.
        """
        id_columns = ["exposure_id", "viewer_id"] if once else ["viewer_id"]
        exposures = self.placed().select(*id_columns, *keys)
        group_keys = exposures.drop("exposure_id").columns

        def count_exposures(df: DataFrame) -> DataFrame:
            df = df.distinct() if once else df
            return df.groupBy(*group_keys).agg(F.count("*").alias("exposures"))

        counts = self.shards.summarise(exposures, count_exposures)
        return self.of_known_viewers(counts, *profile)

    def partitions(self) -> DataFrame:
        """List the (campaign, year) partitions that may hold fact rows, without reading viewers."""
        return self.placed().select("campaign_id", exposure_year()).distinct()

    def partition_sizes(self) -> DataFrame:
        """Count the fact rows in each (campaign, year) partition as ``row_count``."""
        counts = self.per_viewer("campaign_id", exposure_year())
        return counts.groupBy(*FACT_PARTITIONS).agg(
            F.sum("exposures").alias("row_count")
        )
