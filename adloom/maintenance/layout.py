"""Build the fact and KPI tables, and partition them so campaigns can be shared individually."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.time import month_start
from adloom.operators.kpis import KPI_TABLE, campaign_kpis, compute_kpis_from_facts
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE, StarSchema, exposure_year
from adloom.sources.batches import fingerprint_aggregates
from adloom.sources.catalog import Schema
from adloom.sources.scratch import materialize_to_parquet

KPI_PARTITIONS = ("campaign_id",)


def build_facts(schema: Schema, partitioned: bool = False) -> DataFrame:
    """Build and save the fact table, optionally partitioned by campaign and year."""
    star = StarSchema.of(schema)
    facts = star.facts(exposure_year()) if partitioned else star.facts()
    initial_progress = {"months": {}, "progress": [], "profile_progress": []}
    partition_by = FACT_PARTITIONS if partitioned else ()
    return schema.save(FACT_TABLE, facts, partition_by, notes=initial_progress)


def build_kpis(schema: Schema, partitioned: bool = False) -> DataFrame:
    """Save the KPI table built from the four source tables, optionally partitioned by campaign."""
    kpis = campaign_kpis(StarSchema.of(schema))
    return schema.save(KPI_TABLE, kpis, KPI_PARTITIONS if partitioned else ())


def partition_facts(schema: Schema, table: str = FACT_TABLE) -> DataFrame:
    """Rewrite an existing fact table, partitioned by campaign and year."""
    facts = schema.table(table).withColumn(
        "exposure_year", exposure_year("exposure_timestamp")
    )
    return schema.save(table, facts, FACT_PARTITIONS)


def partition_kpis(schema: Schema, table: str = KPI_TABLE) -> DataFrame:
    """Rewrite an existing KPI table, partitioned by campaign."""
    return schema.save(table, schema.table(table), KPI_PARTITIONS)


def get_or_create_fact_table(schema: Schema) -> DataFrame:
    """Return the fact table regardless of how it was loaded, building it only if it is missing.

    A saved, unpartitioned table without version history is partitioned first.
    """
    if not schema.exists(FACT_TABLE):
        return build_facts(schema, partitioned=True)
    definition = schema.definition(FACT_TABLE)
    if (
        definition.is_saved
        and not definition.storage.partition_by
        and not definition.has_history
    ):
        return partition_facts(schema)
    return schema.table(FACT_TABLE)


def sync_kpi_table(schema: Schema) -> DataFrame:
    """Rebuild the partitioned KPI table from the facts, or return it as is if it has history."""
    if schema.definition(KPI_TABLE).has_history:
        return schema.table(KPI_TABLE)
    if not schema.exists(FACT_TABLE):
        return build_kpis(schema, partitioned=True)
    return schema.save(
        KPI_TABLE, compute_kpis_from_facts(schema.table(FACT_TABLE)), KPI_PARTITIONS
    )


class MonthlyLoader:
    """Loads the partitioned fact table incrementally, one batch per calendar month of arrival.

    Late-arriving rows go into the partition for their exposure year, and existing files are not
    rewritten. The table stores a fingerprint of each loaded month's exposures. If the source
    fingerprint changes, because the month was incomplete or a file arrived late, the missing rows
    are appended.

    The exposures for all pending months are joined in a single pass.
    """

    def __init__(self, schema: Schema, star: StarSchema):
        self.schema = schema
        self.star = star
        if schema.exists(FACT_TABLE) and not self._loaded() and not self._is_blank():
            raise ValueError(
                f"{FACT_TABLE} was filled in another way, and may hold these rows"
            )
        schema.declare(
            FACT_TABLE, self._facts(star.exposures.limit(0)), FACT_PARTITIONS
        )
        monthly_fingerprints = star.exposures.groupBy(month_start("received_at")).agg(
            *fingerprint_aggregates("exposure_id")
        )
        self._offered = {
            month: list(map(int, fingerprint))
            for month, *fingerprint in monthly_fingerprints.collect()
        }

    def months(self) -> list[date]:
        """Return the first day of every month in which exposures were received, oldest first."""
        return sorted(self._offered)

    def append(self, month: date) -> bool:
        """Append the exposures received in ``month``. Return False if all are already loaded."""
        loaded_months = self._loaded()
        if loaded_months.get(str(month)) == self._offered[month]:
            return False
        in_month = F.col("batch_month") == month
        new_facts = self._pending_facts.filter(in_month)
        if str(month) in loaded_months:
            existing_facts = self.schema.table(FACT_TABLE).filter(in_month)
            missing_ids = new_facts.select("exposure_id").exceptAll(
                existing_facts.select("exposure_id")
            )
            new_facts = new_facts.distinct().join(missing_ids, "exposure_id")
        version = (self.schema.definition(FACT_TABLE).version or 0) + 1
        notes = {"months": loaded_months | {str(month): self._offered[month]}}
        return self.schema.append(FACT_TABLE, new_facts, version, notes=notes)

    def append_all(self) -> int:
        """Append all pending months, oldest first, and return how many were appended."""
        return sum(map(self.append, self.months()))

    @cached_property
    def _pending_facts(self) -> DataFrame:
        loaded_months = self._loaded()
        pending_months = [
            m
            for m, fingerprint in self._offered.items()
            if loaded_months.get(str(m)) != fingerprint
        ]
        exposures = self.star.exposures.filter(
            month_start("received_at").isin(pending_months)
        )
        return materialize_to_parquet(self._facts(exposures), "batch_month")

    def _loaded(self) -> dict[str, list[int]]:
        return self.schema.definition(FACT_TABLE).notes.get("months", {})

    def _is_blank(self) -> bool:
        definition = self.schema.definition(FACT_TABLE)
        return definition.is_saved and not definition.commits

    def _facts(self, exposures: DataFrame) -> DataFrame:
        batch_month = month_start("received_at").alias("batch_month")
        return self.star.over(exposures).facts(exposure_year(), batch_month)
