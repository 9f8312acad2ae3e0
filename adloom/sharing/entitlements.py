"""Row- and column-level access control on the fact table, resolved for all recipients at once.

An object filters the fact table on its partition columns: by campaign and by a year pattern.
Permissions are therefore resolved once per partition, deduplicating overlapping objects and
repeated grants, and then applied to the fact rows with a single equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import instant
from adloom.operators.joins import join_null_safe
from adloom.operators.star import FACT_COLUMNS, FACT_PARTITIONS, FACT_TABLE
from adloom.session import prepare_join_lookup
from adloom.sources.files import TableSource

WHOLE_SCHEMA = "*"

# Any fact column can be masked; SENSITIVE_COLUMNS lists the ones that usually are.
HIDEABLE_COLUMNS = (*FACT_COLUMNS, "exposure_year")
SENSITIVE_COLUMNS = ("viewer_id", "age", "gender", "location", "budget")


def year_matches_pattern(year: Column, pattern: Column) -> Column:
    """Return whether the year matches a LIKE pattern. Only ``%`` and ``_`` are special."""
    escaped_pattern = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(year.cast("string"), escaped_pattern)


def filter_active_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that have not been removed from their share."""
    return objects.filter(F.col("removed_at").isNull())


def filter_fact_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that expose the fact table, including whole-schema objects."""
    return objects.filter(F.col("source_table").isin(FACT_TABLE, WHOLE_SCHEMA))


def explode_with_wildcard(column: str) -> Column:
    """Explode a column into its own value and null, which acts as a wildcard in filters."""
    return F.explode(F.array_distinct(F.array(column, F.lit(None))))


def join_covering_objects(partitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each row of ``partitions`` to every object that covers its campaign and year.

    Each partition is keyed by both its campaign and null, which matches objects with no campaign
    filter. This allows a hash join.
    """
    exploded = partitions.withColumn("scope", explode_with_wildcard("campaign_id"))
    slices = filter_fact_objects(objects).withColumnRenamed("campaign_id", "scope")
    return join_null_safe(exploded, slices, ["scope"]).filter(
        F.col("year_like").isNull()
        | year_matches_pattern(F.col("exposure_year"), F.col("year_like"))
    )


@dataclass(frozen=True, eq=False)
class Permissions:
    """The objects in all shares, and the grants on those shares."""

    objects: DataFrame
    grants: DataFrame

    @classmethod
    def of(cls, source: TableSource) -> Permissions:
        """Load the ``share_objects`` and ``share_grants`` tables from ``source``."""
        return cls(source.table("share_objects"), source.table("share_grants"))

    def as_of(self, timestamp: datetime) -> Permissions:
        """Return a point-in-time snapshot of the objects and grants, ignoring later changes."""

        def snapshot(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
            ended_at = F.when(F.col(end_col) <= instant(timestamp), F.col(end_col))
            return df.filter(F.col(start_col) <= instant(timestamp)).withColumn(
                end_col, ended_at
            )

        objects = snapshot(self.objects, "added_at", "removed_at")
        return Permissions(objects, snapshot(self.grants, "granted_at", "revoked_at"))

    def held_objects(self) -> DataFrame:
        """Join objects, including removed ones, to recipients with an active grant on the share."""
        active_grants = self.grants.filter(F.col("revoked_at").isNull())
        recipients = active_grants.select("share_name", "recipient_name").distinct()
        return self.objects.join(recipients, "share_name")

    def entitlements(self, partitions: DataFrame) -> DataFrame:
        """Return one row per recipient and readable partition.

        ``withheld_columns`` is the intersection of the hidden columns of all objects that give the
        recipient access to the partition.
        """
        covered = join_covering_objects(
            partitions.select(*FACT_PARTITIONS),
            filter_active_objects(self.held_objects()),
        )
        hidden_sets = F.collect_set(
            F.coalesce(F.array_compact("hidden_columns"), F.array())
        )
        withheld = F.reduce(
            hidden_sets, hidden_sets[0], lambda acc, x: F.array_intersect(acc, x)
        )
        return covered.groupBy("recipient_name", *FACT_PARTITIONS).agg(
            F.sort_array(withheld).alias("withheld_columns")
        )

    def entitled_rows(
        self, facts: DataFrame, partitions: DataFrame | None = None
    ) -> DataFrame:
        """Return each fact row once per entitled recipient, with ``withheld_columns``.

        Pass the distinct campaigns and years as ``partitions``, or any superset of them, when
        that is cheaper than deriving them from ``facts``.
        """
        if partitions is None:
            partitions = facts.select(*FACT_PARTITIONS).distinct()
        return join_null_safe(
            facts, prepare_join_lookup(self.entitlements(partitions)), FACT_PARTITIONS
        )


def mask_hidden_columns(entitled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set each of ``columns`` to null in rows that list it in ``withheld_columns``."""
    return entitled_df.withColumns(
        {
            name: F.when(~F.array_contains("withheld_columns", name), F.col(name))
            for name in columns
        }
    )
