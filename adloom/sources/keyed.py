"""Merge-on-read tables with one row per primary key, updated through upserts and deletes.

Corrections touch a few rows scattered across a table, so applying them in place would mean a full
rewrite for every batch. Instead, a base table is written once, each batch is appended to a change
log, and the table is exposed as a view that applies the latest change for each key. Periodic
compaction turns reads back into plain scans. It writes to the base table, or to a separate
snapshot if earlier versions must remain readable.

A change batch contains the table's columns, the ordering columns and a ``deleted`` flag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.errors import VersionUnavailable
from adloom.operators.joins import union_by_name
from adloom.operators.ordered import get_latest_records
from adloom.session import is_broadcastable
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.definitions import BATCH_COLUMN, TableDefinition

DELETED_COLUMN = "deleted"
VERSION_COLUMN = "table_version"
COMPACTION_INTERVAL = 32

_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")


class KeyedTable:
    """Base class for keyed tables, which are stored as a base table plus a change log."""

    def __init__(self, schema: Schema, name: str):
        self.schema = schema
        self.name = name
        self.base = f"{name}{INTERNAL_SEPARATOR}base"
        self.changes = f"{name}{INTERNAL_SEPARATOR}changes"

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self.schema.exists(self.changes) and bool(
            self.schema.definition(self.name).query
        )

    def key(self) -> list[str]:
        """Return the primary key columns."""
        return self.schema.definition(self.base).notes["key"]

    def order(self) -> list[str]:
        """Return the ordering columns that determine the latest change for a key."""
        return self.schema.definition(self.base).notes["order"]

    def log(self) -> TableDefinition:
        """Return the table definition of the change log."""
        return self.schema.definition(self.changes)

    def _make_room(self, *extra_tables: str) -> None:
        """Reject reinitialization and drop internal tables left by an earlier table of this name."""
        if KeyedTable.exists(self):
            raise ValueError(
                f"{self.name} already takes changes and cannot be started again"
            )
        self.schema.replaceable(self.name)
        for table in (self.base, self.changes, *extra_tables):
            self.schema.drop(table)

    def _define(self, template_df: DataFrame, versioned: bool) -> None:
        self.schema.declare(
            self.changes, template_df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        self.schema.define_view(self.name, self._merged("true"), versioned)

    def _merged(
        self, condition: str, source_table: str | None = None, broadcast: bool = False
    ) -> str:
        """Build SQL applying changes that match ``condition`` to ``source_table`` or the base."""
        base_definition = self.schema.definition(self.base)
        key_sql = ", ".join(base_definition.notes["key"])
        order_sql = ", ".join(base_definition.notes["order"])
        columns = [f"`{name}`" for name in base_definition.storage.columns]
        changes_sql = f"{self.schema.qualified(self.changes)} WHERE {condition}"
        hint = "/*+ BROADCAST(changed) */" if broadcast else ""
        return f"""
            SELECT {hint} {", ".join(columns)}
            FROM {self.schema.qualified(source_table or self.base)}
            LEFT ANTI JOIN (SELECT DISTINCT {key_sql} FROM {changes_sql}) AS changed USING ({key_sql})
            UNION ALL
            SELECT {", ".join(f"newest.{name}" for name in columns)}
            FROM (
                SELECT max_by(struct({", ".join(columns)}, {DELETED_COLUMN}), struct({order_sql})) AS newest
                FROM {changes_sql}
                GROUP BY {key_sql}
            )
            WHERE NOT newest.{DELETED_COLUMN}
        """


class MergedTable(KeyedTable):
    """A keyed table that accepts out-of-order changes.

    The ordering values of each key's latest change, including deletes, are retained across
    compactions, so a late-arriving older change cannot overwrite a row or restore a deleted one.
    """

    def __init__(
        self, schema: Schema, name: str, compaction_interval: int = COMPACTION_INTERVAL
    ):
        super().__init__(schema, name)
        self.fold_every = compaction_interval
        self._folded = f"{name}{INTERNAL_SEPARATOR}folded"

    def start(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        order_types: Mapping[str, str],
        version: int = 0,
    ) -> None:
        """Initialize the base table. ``order_types`` maps each ordering column to its data type."""
        self._make_room(self._folded)
        metadata = {"key": list(key_columns), "order": list(order_types)}
        base_df = self.schema.save(self.base, df, version=version, notes=metadata)
        null_order_columns = {
            name: F.lit(None).cast(data_type) for name, data_type in order_types.items()
        }
        self._define(base_df.withColumns(null_order_columns), versioned=False)

    def last_batch(self) -> int:
        """Return the last merged batch ID, or the initial version if nothing has been merged."""
        last_batch_id = self.log().version
        return (
            self.schema.definition(self.base).version
            if last_batch_id is None
            else last_batch_id
        )

    def merge(
        self, changes_df: DataFrame, batch_id: int, metadata: Mapping | None = None
    ) -> bool:
        """Merge one batch atomically. Return ``False`` if it was already merged."""
        key_columns = self.key()
        order_columns = self.order()
        log = self.log()
        latest_df = get_latest_records(
            changes_df.select(*log.storage.columns), key_columns, order_columns
        )
        if self.schema.exists(self._folded):
            compacted_df = self.schema.table(self._folded).select(
                *key_columns, F.struct(*order_columns).alias("folded")
            )
            is_newer = F.coalesce(
                F.struct(*order_columns) > F.col("folded"), F.lit(True)
            )
            latest_df = (
                latest_df.join(compacted_df, key_columns, "left")
                .filter(is_newer)
                .drop("folded")
            )
        appended = self.schema.append(self.changes, latest_df, batch_id, notes=metadata)
        if len(self.log().commits) >= self.fold_every:
            self.fold()
        return appended

    def fold(self) -> None:
        """Compact the change log into the base table. Readers see the same rows at every step."""
        if self.log().commits:
            key_columns = self.key()
            order_columns = self.order()
            tables = filter(self.schema.exists, (self._folded, self.changes))
            ordering_df = union_by_name(
                self.schema.table(table).select(*key_columns, *order_columns)
                for table in tables
            )
            self.schema.save(
                self._folded,
                get_latest_records(ordering_df, key_columns, order_columns),
            )
            self.schema.save(self.base, self.read())
            self.schema.forget(self.changes, through=self.last_batch())

    def fold_if_large(self) -> None:
        """Compact if the changed keys are too large to broadcast, to avoid a shuffle on read."""
        if not is_broadcastable(self.schema.table(self.changes).select(*self.key())):
            self.fold()

    def read(self) -> DataFrame:
        """Read the table with all merged batches applied."""
        return self.schema.table(self.name)


class VersionedTable(KeyedTable):
    """A keyed table with numbered commits and time travel to earlier versions.

    It stores the oldest version and at most one later snapshot. A read starts from the closer of
    the two at or before the requested version and applies only the subsequent commits, regardless
    of the length of the history.
    """

    def __init__(self, schema: Schema, name: str):
        super().__init__(schema, name)
        self.snapshot = f"{name}{INTERNAL_SEPARATOR}snapshot"

    def exists(self) -> bool:
        """Return whether the initial version has been committed."""
        return super().exists() and self.order() == [VERSION_COLUMN]

    def start(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: Sequence[str] = (),
        version: int = 0,
        committed_at: datetime | None = None,
    ) -> None:
        """Commit the initial version."""
        self._make_room(self.snapshot)
        metadata = {"key": list(key_columns), "order": [VERSION_COLUMN]}
        base_df = self.schema.save(
            self.base,
            df,
            partition_by,
            version=version,
            committed_at=committed_at,
            notes=metadata,
        )
        self._define(
            base_df.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint")),
            versioned=True,
        )

    def commit(
        self, changes_df: DataFrame, version: int, committed_at: datetime | None = None
    ) -> None:
        """Commit a version, unless already committed. Expects at most one change per key."""
        base_definition = self.schema.definition(self.base)
        if version > base_definition.version:
            version_column = F.lit(version).cast("bigint").alias(VERSION_COLUMN)
            commit_df = changes_df.select(
                *base_definition.storage.columns, version_column, DELETED_COLUMN
            )
            self._follow_log()
            self.schema.append(
                self.changes, commit_df, version, committed_at=committed_at
            )

    def fold(self) -> None:
        """Compact the latest version into the snapshot. Readers see the same rows at every step."""
        latest_version = max(self.versions())
        _, batch_ids = self._route_to(latest_version)
        if batch_ids:
            partition_by = self.schema.definition(self.base).storage.partition_by
            self.schema.save(
                self.snapshot,
                self.read(latest_version),
                partition_by,
                version=latest_version,
            )
        self._show_newest()

    def fold_if_large(self) -> None:
        """Optimize the table after commits so reading the latest version does not shuffle it.

        Broadcast the keys changed since the last compaction if small enough; otherwise compact.
        """
        _, batch_ids = self._route_to(max(self.versions()))
        if batch_ids and self._change_few_keys(batch_ids):
            self._show_newest()
        else:
            self.fold()

    def versions(self) -> dict[int, datetime | None]:
        """Return the commit timestamp of each readable version, oldest version first."""
        base_commit = self.schema.definition(self.base).commits[0]
        return {
            commit.version: commit.committed_at
            and datetime.fromisoformat(commit.committed_at)
            for commit in [
                base_commit,
                *(c for c in self.log().commits if c.version > base_commit.version),
            ]
        }

    def expired_versions(self) -> list[int]:
        """Return previously committed versions that are no longer readable."""
        return self.schema.definition(self.base).notes.get("expired", [])

    def version_at(self, timestamp: datetime) -> int:
        """Return the highest version committed at or before ``timestamp``, or 0 if there is none."""
        candidates = [
            v
            for v, committed_at in self.versions().items()
            if committed_at is not None and committed_at <= timestamp
        ]
        return max(candidates, default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        if version is None:
            return self.schema.table(self.name)
        oldest_version = self.schema.definition(self.base).version
        if version < oldest_version:
            raise VersionUnavailable(
                f"{self.name} is readable from version {oldest_version} on"
            )
        return self.schema.spark.sql(self._as_of(int(version)))

    def net_changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the latest change for each key in the range ``(from_version, to_version]``."""
        in_range = F.col(VERSION_COLUMN).between(from_version + 1, to_version)
        return get_latest_records(
            self.schema.table(self.changes).filter(in_range),
            self.key(),
            [VERSION_COLUMN],
        )

    def expire(self, keep: int) -> None:
        """Retain the latest ``keep`` versions and remove rows that only older versions need."""
        if keep < 1:
            raise ValueError("at least the newest version must be kept")
        versions = self.versions()
        expiring_versions = list(versions)[:-keep]
        oldest_retained = list(versions)[-keep:][0]
        if expiring_versions:
            self.schema.save(
                self.base,
                self.read(oldest_retained),
                self.schema.definition(self.base).storage.partition_by,
                version=oldest_retained,
                committed_at=versions[oldest_retained],
                notes={"expired": [*self.expired_versions(), *expiring_versions]},
            )
        self._show_newest()
        if (
            self.schema.definition(self.snapshot).version or oldest_retained
        ) <= oldest_retained:
            self.schema.drop(self.snapshot)
        self.schema.forget(self.changes, through=oldest_retained)

    def _route_to(self, version: int) -> tuple[str, dict[int, int]]:
        """Return the base or snapshot to read ``version`` from, and batch IDs to apply by version."""
        table_versions = {
            table: self.schema.definition(table).version
            for table in (self.base, self.snapshot)
        }
        candidates = (
            table
            for table, v in table_versions.items()
            if v is not None and v <= version
        )
        source_table = max(candidates, key=table_versions.get)
        commits = self.log().commits
        return source_table, {
            c.version: c.batch
            for c in commits
            if table_versions[source_table] < c.version <= version
        }

    def _change_few_keys(self, batch_ids: Mapping[int, int]) -> bool:
        changes_df = self.schema.files(self.changes, BATCH_COLUMN).filter(
            F.col(BATCH_COLUMN).isin(*batch_ids.values())
        )
        return is_broadcastable(changes_df.select(*self.key()))

    def _as_of(self, version: int) -> str:
        source_table, batch_id_by_version = self._route_to(version)
        if not batch_id_by_version:
            return f"SELECT * FROM {self.schema.qualified(source_table)}"
        version_filter = f"{VERSION_COLUMN} BETWEEN {min(batch_id_by_version)} AND {max(batch_id_by_version)}"
        return self._merged(
            version_filter, source_table, self._change_few_keys(batch_id_by_version)
        )

    def _show_newest(self) -> None:
        """Redefine the view with the cheapest query for the latest version."""
        self.schema.restate_view(self.name, self._as_of(max(self.versions())))

    def _follow_log(self) -> None:
        """Redefine the view over the full change log so new commits are visible immediately."""
        self.schema.restate_view(self.name, self._merged("true"))


def read_version(schema: Schema, name: str, version: int | None = None) -> DataFrame:
    """Read any table in the schema as of ``version``, whether written by commits or by appends."""
    versioned_table = VersionedTable(schema, name)
    if version is not None and versioned_table.exists():
        return versioned_table.read(version)
    return schema.table(name, version)


def list_partition_values(schema: Schema, name: str) -> DataFrame:
    """List the partitions of a saved or keyed table that may contain rows, without a full scan."""
    keyed_table = KeyedTable(schema, name)
    if not keyed_table.exists():
        return schema.partitions(name)
    base_partitions_df = schema.partitions(keyed_table.base)
    return base_partitions_df.union(
        schema.table(keyed_table.changes).select(*base_partitions_df.columns)
    ).distinct()


def stored_rows(schema: Schema, name: str) -> DataFrame:
    """Return a table's physical rows with ``file_path``, ``file_size`` and a ``current`` flag."""
    keyed_table = KeyedTable(schema, name)
    if not keyed_table.exists():
        return schema.files(name, *_FILE_METADATA_COLUMNS, "true AS current")
    key_columns = keyed_table.key()
    sort_key = F.struct(*keyed_table.order())
    changes_df = schema.files(keyed_table.changes, *_FILE_METADATA_COLUMNS)
    latest_df = changes_df.groupBy(*key_columns).agg(F.max(sort_key).alias("deciding"))
    is_current = F.col("deciding").isNull() | (
        (sort_key == F.col("deciding")) & ~F.col(DELETED_COLUMN)
    )
    stored_df = union_by_name(
        [schema.files(keyed_table.base, *_FILE_METADATA_COLUMNS), changes_df]
    ).join(latest_df, key_columns, "left")
    return stored_df.withColumn("current", is_current).drop("deciding")
