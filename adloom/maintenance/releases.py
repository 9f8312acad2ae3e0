"""Resumable pipeline from input files to published tables.

A release is staged under internal table names, which are never listed or shared. A staged table
exists only once it is fully written. Appending a row to the release log commits the release, and
its tables are then promoted by renaming them, without copying data. Shares reference the public
names, so they serve each new release automatically. If a run is interrupted during promotion, the
next run completes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adloom.maintenance.layout import KPI_PARTITIONS
from adloom.operators.kpis import KPI_TABLE, compute_kpis_from_facts
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, StarSchema, exposure_year
from adloom.session import run_concurrently, create_literal_df
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.columns import AD_TABLES
from adloom.sources.files import InputFolder, TableSource

STEPS = ("load", "facts", "kpis", "publish")
RELEASED_TABLES = (*AD_TABLES, FACT_TABLE, KPI_TABLE)

_RELEASES_TABLE = f"schema{INTERNAL_SEPARATOR}releases"


class ReleaseManager:
    """Manages a schema's versioned releases. Published tables carry their release's version."""

    def __init__(self, schema: Schema):
        self.schema = schema

    def newest(self) -> int | None:
        """Return the latest published version, if any."""
        return self.schema.definition(_RELEASES_TABLE).version

    def visible(self) -> dict[str, int | None]:
        """Return the version of each public table that is visible to readers."""
        return {
            name: self.schema.definition(name).version for name in self.schema.names()
        }

    def is_taking_over(self) -> bool:
        """Return whether the latest committed release still has tables awaiting promotion."""
        return any(
            map(_StagedRelease(self.schema, self.newest() or 0).has, RELEASED_TABLES)
        )

    def run(self, inputs: TableSource, stop_after: str = STEPS[-1]) -> None:
        """Build and publish the next release, resuming from any interrupted run."""
        spark = self.schema.spark
        steps = STEPS[: STEPS.index(stop_after) + 1]
        latest_release = _StagedRelease(self.schema, self.newest() or 0)
        if self.is_taking_over():
            latest_release.take_over()
            return
        for name in RELEASED_TABLES:
            self.schema.replaceable(name)
        staged = _StagedRelease(self.schema, latest_release.version + 1)
        missing_tables = [name for name in AD_TABLES if not staged.has(name)]
        if isinstance(inputs, InputFolder):
            run_concurrently(spark, inputs.verify, missing_tables)
        run_concurrently(
            spark, lambda name: staged.save(name, inputs.table(name)), missing_tables
        )
        if "facts" in steps and not staged.has(FACT_TABLE):
            staged.save(
                FACT_TABLE,
                StarSchema.of(staged).facts(exposure_year()),
                *FACT_PARTITIONS,
            )
        if "kpis" in steps and not staged.has(KPI_TABLE):
            staged.save(
                KPI_TABLE,
                compute_kpis_from_facts(staged.table(FACT_TABLE)),
                *KPI_PARTITIONS,
            )
        if "publish" in steps:
            log_entry = create_literal_df(spark, [(staged.version,)], "version bigint")
            self.schema.append(_RELEASES_TABLE, log_entry, staged.version)
            staged.take_over()


@dataclass(frozen=True)
class _StagedRelease:
    """A release's staged tables, stored under internal names until they are promoted."""

    schema: Schema
    version: int

    def has(self, name: str) -> bool:
        return self.schema.exists(self._internal(name))

    def table(self, name: str) -> DataFrame:
        return self.schema.table(self._internal(name))

    def save(self, name: str, df: DataFrame, *partition_by: str) -> None:
        self.schema.save(self._internal(name), df, partition_by, version=self.version)

    def take_over(self) -> None:
        def promote_table(name: str) -> None:
            self.schema.rename(self._internal(name), name)

        run_concurrently(self.schema.spark, promote_table, RELEASED_TABLES)

    def _internal(self, name: str) -> str:
        return f"{name}{INTERNAL_SEPARATOR}release{self.version}"
