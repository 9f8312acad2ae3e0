"""Manage tables in a Spark catalog schema with atomic writes.

Plain Parquet tables cannot be overwritten from themselves, and expose partial appends. Readers
therefore query a view over a storage table. An overwrite populates a new storage table, and an
append writes rows under a new batch ID that the view still filters out. The view is updated
once the files are complete.

Each table supports one writer at a time. Only directories created by this process are ever
deleted; obsolete ones from earlier runs are left in place and listed by ``Schema.retired``.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from adloom.errors import HistoryWouldBeLost, SchemaMismatch, VersionUnavailable
from adloom.session import default_settings, require_shared_storage, shared_folder
from adloom.sources.columns import to_ddl
from adloom.sources.definitions import (
    BATCH_COLUMN,
    NULL_PARTITION_VALUE,
    Commit,
    TableDefinition,
    TableStorage,
)
from adloom.sources.folders import JsonDocumentStore, Folder

_log = logging.getLogger(__name__)

# Names containing this separator denote a job's internal tables and are never listed or shared.
INTERNAL_SEPARATOR = "__"

# Per-file overhead dominates partitioned writes, so even a small write should use every core.
_PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid schema or table name: {name!r}")
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(folder: str) -> str:
    pairs = (part.split("=") for part in folder.split("/"))
    assignments = (
        f"{k} = {'NULL' if v == NULL_PARTITION_VALUE else _quote_sql_string(unquote(v))}"
        for k, v in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _read_storage(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    storage: TableStorage,
    path_suffix: str = "",
) -> DataFrame:
    """Read the stored columns from the storage location and any reused (``borrowed``) partitions."""
    paths = {storage.location: storage.location + path_suffix}
    for base_path, partition_dirs in storage.borrowed.items():
        glob_alternatives = ",".join(
            re.sub(r"[,}]", r"\\\g<0>", partition_dir)
            for partition_dir in partition_dirs
        )
        paths[base_path] = f"{base_path}/{{{glob_alternatives}}}"
    dfs = (
        reader_factory()
        .schema(to_ddl(storage.stored_columns))
        .option("basePath", base_path)
        .load(path, storage.file_format, **storage.options)
        for base_path, path in paths.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


class Schema:
    """A catalog schema, created if it does not exist. Table names are case-insensitive."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = _normalize_identifier(name)
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.name}` {location_clause}")
        self.location = spark.catalog.getDatabase(self.name).locationUri
        require_shared_storage(spark, self.location)
        self._definitions = JsonDocumentStore(spark, f"{self.location}/_definitions")
        self._register_forgotten()

    @classmethod
    def open(cls, spark: SparkSession, name: str | None = None) -> Schema:
        """Open the named schema or, given no name, create one in the cluster's shared directory."""
        if name is not None:
            return cls(spark, name)
        name = f"adloom_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{shared_folder(spark)}/{name}")

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"`{self.name}`.`{_normalize_identifier(name)}`"

    def names(self) -> list[str]:
        """List non-internal tables and views, including those created by other applications."""
        return sorted(
            name for name in self._catalog_names() if INTERNAL_SEPARATOR not in name
        )

    def saved_names(self) -> list[str]:
        """List the tables whose files were written by this library, including internal tables."""
        return sorted(
            name for name in self._definitions.names() if self.definition(name).is_saved
        )

    def exists(self, name: str) -> bool:
        """Check whether the table is published and readable."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def definition(self, name: str) -> TableDefinition:
        """Return the table's layout and commit history, or an empty definition if it is unknown."""
        document = self._definitions.read(_normalize_identifier(name))
        return TableDefinition.parse(document) if document else TableDefinition()

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot as of ``version``."""
        if version is None:
            return self.spark.table(self.qualified(name))
        definition = self.definition(name)
        if not definition.commits or version < definition.commits[0].version:
            raise VersionUnavailable(f"{name} has no readable version {version}")
        return self.spark.sql(self._query(definition, version))

    def preview(self, name: str, num_rows: int = 5) -> DataFrame:
        """Return up to ``num_rows`` rows of the table for inspection."""
        return self.table(name).limit(num_rows)

    def partitions(self, name: str, *extra_exprs: str) -> DataFrame:
        """Return a saved table's distinct partition values using only catalog metadata.

        Include ``partition`` in ``extra_exprs`` to select the partition directory name.
        """
        storage = self._saved(name).storage

        def parse_partition_value(column: str) -> Column:
            encoded = F.regexp_extract("partition", f"(?:^|/){column}=([^/]*)", 1)
            decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
            return (
                F.nullif(decoded, F.lit(NULL_PARTITION_VALUE))
                .cast(storage.columns[column])
                .alias(column)
            )

        partitions_df = self._folders(storage).select(
            "*", *map(parse_partition_value, storage.partition_by)
        )
        return partitions_df.selectExpr(
            *storage.unescaped(storage.partition_by), *extra_exprs
        )

    def files(self, name: str, *extra_exprs: str, **options: str) -> DataFrame:
        """Read a saved table from its files, with optional SQL expressions and reader options."""
        definition = self._saved(name)
        storage = definition.storage
        if options:
            df = _read_storage(lambda: self.spark.read.options(**options), storage)
        else:
            df = self.spark.table(self.qualified(storage.table))
        columns = storage.unescaped(storage.columns)
        return df.filter(definition.batch_filter()).selectExpr(*columns, *extra_exprs)

    def stream(self, name: str, **filters: str) -> DataFrame:
        """Stream a saved table's rows as they are appended, each with its batch ID.

        ``filters`` are column equality filters. A file stream lists all files under its path
        before filtering, so the path is also narrowed when the partition value is path-safe.
        """
        storage = self._saved(name).storage
        path_suffix = ""
        first_partition_column = storage.folders[0]
        if re.fullmatch(
            r"[A-Za-z0-9][A-Za-z0-9_-]*", filters.get(first_partition_column, "")
        ):
            # Braces turn the path into a glob, so the directory does not have to exist yet.
            path_suffix = (
                f"/{first_partition_column}={{{filters[first_partition_column]}}}"
            )
        columns = storage.unescaped([*storage.columns, BATCH_COLUMN])
        stream_df = _read_storage(
            lambda: self.spark.readStream, storage, path_suffix
        ).selectExpr(*columns)
        for column, value in filters.items():
            stream_df = stream_df.filter(F.col(column) == value)
        return stream_df

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        version: int | None = None,
        committed_at: datetime | None = None,
        notes: Mapping | None = None,
        check: Callable[[DataFrame], None] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        ends_history: bool = False,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the saved rows.

        ``check`` validates the written rows before they are published and may raise. The version
        number is preserved unless ``version`` is given, so previously appended batches still count
        as committed after a rewrite. Overwriting a table with version history raises unless
        ``ends_history`` is set. With ``rebalance`` disabled, rows are written using their existing
        partitioning.
        """
        previous = self.definition(name) if ends_history else self.replaceable(name)
        if version is None:
            version = previous.version or 0
        storage = self._create_storage(
            name, dict(df.dtypes), partition_by, file_format, options
        )
        commit = Commit(version, 0, committed_at and committed_at.isoformat())
        definition = TableDefinition(
            storage,
            commits=[commit],
            settled=version,
            next_batch=1,
            notes=dict(notes or {}),
        )
        try:
            self._write(storage, df, commit.batch, rebalance)
            if check:
                check(self.spark.sql(self._query(definition)))
        except Exception:
            self._give_up(storage)
            raise
        self._replace(name, previous, definition)
        return self.table(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        version: int,
        partition_by: Sequence[str] = (),
        *,
        committed_at: datetime | None = None,
        notes: Mapping | None = None,
    ) -> bool:
        """Append ``df`` as ``version``, creating the table if needed. Versions must increase.

        If the version is already committed, skip the write and return False. This makes retrying
        a batch after a failure idempotent.
        """
        self.declare(name, df, partition_by)
        previous = self._saved(name)
        if not previous.storage.batched:
            raise ValueError(f"{name} is a text export, which can only be replaced")
        if previous.holds(version):
            return False
        if previous.version is not None and version < previous.version:
            raise ValueError(
                f"{name} is already at version {previous.version}, past {version}"
            )
        if dict(df.dtypes) != previous.storage.columns:
            raise SchemaMismatch(
                f"{name} holds {previous.storage.columns}, not {df.dtypes}"
            )
        pending = replace(previous, next_batch=previous.next_batch + 1)
        self._record(name, pending)
        self._write(previous.storage, df, previous.next_batch)
        commit = Commit(
            version, previous.next_batch, committed_at and committed_at.isoformat()
        )
        notes = {**pending.notes, **(notes or {})}
        self._publish(
            name, replace(pending, commits=[*pending.commits, commit], notes=notes)
        )
        return True

    def declare(
        self, name: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        if not self.exists(name):
            storage = self._create_storage(name, dict(template_df.dtypes), partition_by)
            self._replace(name, self.definition(name), TableDefinition(storage))

    def rewrite(
        self, name: str, df: DataFrame, only: Collection[str] | None = None
    ) -> None:
        """Rewrite a table's data files, preserving its version history.

        ``df`` must derive from ``files(name, BATCH_COLUMN)`` and is written without repartitioning.
        If it covers just the partition directories in ``only``, all other files are left in place.
        """
        previous = self._saved(name)
        old_storage = previous.storage
        reused_partitions = {}
        if only is not None:
            for base_path, partition_dirs in self._homes(old_storage).items():
                if unchanged_dirs := sorted(set(partition_dirs) - set(only)):
                    reused_partitions[base_path] = unchanged_dirs
        storage = self._create_storage(
            name,
            old_storage.columns,
            old_storage.partition_by,
            borrowed=reused_partitions,
        )
        try:
            self._insert(storage, df)
        except Exception:
            self._give_up(replace(storage, borrowed={}))
            raise
        self._replace(name, previous, replace(previous, storage=storage))

    def forget(self, name: str, through: int) -> None:
        """Delete rows appended up to and including version ``through`` from an unpartitioned table."""
        previous = self.definition(name)
        expired_commits = [
            commit for commit in previous.commits if commit.version <= through
        ]
        if not expired_commits:
            return
        storage = previous.storage
        if storage.partition_by:
            raise ValueError(f"{name} is partitioned; replace it instead")
        updated = replace(
            previous,
            commits=previous.commits[len(expired_commits) :],
            settled=expired_commits[-1].version,
        )
        self._publish(name, updated)
        batch_dirs = [f"{BATCH_COLUMN}={commit.batch}" for commit in expired_commits]
        partition_specs = ", ".join(map(_partition_spec, batch_dirs))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(storage.table)} DROP IF EXISTS {partition_specs}"
        )
        self._retire(name, updated, self._free(storage.location, batch_dirs))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a saved table without copying data, replacing the target. Safe to retry."""
        definition = self.definition(name)
        if definition.is_saved:
            if self.definition(new_name).storage != definition.storage:
                self._replace(new_name, self.replaceable(new_name), definition)
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
            self._record(name, TableDefinition())

    def drop(self, name: str) -> None:
        """Drop a table along with its history and internal tables."""
        for table_name in self._definitions.names():
            if f"{table_name}{INTERNAL_SEPARATOR}".startswith(
                f"{_normalize_identifier(name)}{INTERNAL_SEPARATOR}"
            ):
                previous = self.definition(table_name)
                tombstone = TableDefinition(
                    notes={"retired": previous.notes.get("retired", [])}
                )
                self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table_name)}")
                self._record(table_name, tombstone)
                self._retire(table_name, tombstone, self._give_up(previous.storage))

    def attach(self, name: str, path: str, columns: Mapping[str, str]) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        table = f"{_normalize_identifier(name)}{INTERNAL_SEPARATOR}input_{uuid.uuid4().hex[:8]}"
        storage = TableStorage(table, path, dict(columns), attached=True)
        self._register(storage)
        self._replace(name, self.replaceable(name), TableDefinition(storage))

    def define_view(self, name: str, query: str, versioned: bool = False) -> None:
        """Create or replace a view. It is not materialized and reflects changes to its sources."""
        self._replace(
            name,
            self.replaceable(name),
            TableDefinition(query=query, versioned=versioned),
        )

    def restate_view(self, name: str, query: str) -> None:
        """Replace a view's query with an equivalent one, preserving its history."""
        definition = self.definition(name)
        if definition.query is None:
            raise ValueError(f"{name} is not a view of {self.name}")
        if definition.query != query:
            self._publish(name, replace(definition, query=query))

    def replaceable(self, name: str) -> TableDefinition:
        """Return the table's definition, raising if an overwrite would lose version history."""
        definition = self.definition(name)
        if definition.has_history:
            raise HistoryWouldBeLost(
                f"{self.name}.{name} has earlier versions; drop it first"
            )
        return definition

    def retired(self) -> list[str]:
        """List orphaned directories from earlier runs, for their owner to delete."""
        definitions = map(self.definition, self._definitions.names())
        retired_dirs = {
            path for d in definitions for path in d.notes.get("retired", [])
        }
        return sorted(
            path for path in retired_dirs if Folder(self.spark, path).entries()
        )

    def _saved(self, name: str) -> TableDefinition:
        definition = self.definition(name)
        if not definition.is_saved:
            raise ValueError(f"{name} is not a table that was saved in {self.name}")
        return definition

    def _catalog_names(self) -> set[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def _folders(self, storage: TableStorage) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(storage.table)}")

    def _folder_names(self, storage: TableStorage) -> set[str]:
        return {row.partition for row in self._folders(storage).collect()}

    def _homes(self, storage: TableStorage) -> dict[str, list[str]]:
        """Return the storage table's partition directories, grouped by base path."""
        owned_dirs = sorted(
            self._folder_names(storage).difference(*storage.borrowed.values())
        )
        return {storage.location: owned_dirs, **storage.borrowed}

    def _query(self, definition: TableDefinition, version: int | None = None) -> str:
        storage = definition.storage
        if storage is None:
            return definition.query
        columns = [f"`{name}`" for name in storage.columns]
        table = self.qualified(storage.table)
        # Metastore partition pruning needs plain column references, so unescape only if required.
        if storage.partition_by and storage.escapes_any(self._folder_names(storage)):
            columns = storage.unescaped(storage.columns)
        return f"SELECT {', '.join(columns)} FROM {table} WHERE {definition.batch_filter(version)}"

    def _create_storage(
        self,
        name: str,
        columns: dict[str, str],
        partition_by: Sequence[str],
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        borrowed: Mapping[str, list[str]] | None = None,
    ) -> TableStorage:
        folder = Folder.new(
            self.spark,
            self.location,
            f"{_normalize_identifier(name)}{INTERNAL_SEPARATOR}files_",
        )
        storage = TableStorage(
            folder.address.rpartition("/")[2],
            folder.address,
            columns,
            list(partition_by),
            file_format,
            dict(options or {}),
            borrowed=dict(borrowed or {}),
        )
        self._register(storage)
        return storage

    def _register(self, storage: TableStorage) -> None:
        table = self.qualified(storage.table)
        clauses = [f"({to_ddl(storage.stored_columns)}) USING {storage.file_format}"]
        if storage.options:
            pairs = (
                f"{key} {_quote_sql_string(value)}"
                for key, value in storage.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(pairs)})")
        if storage.folders:
            clauses.append(f"PARTITIONED BY ({', '.join(storage.folders)})")
        # An explicit LOCATION makes the table external, so dropping it never deletes data files.
        clauses.append(f"LOCATION {_quote_sql_string(storage.location)}")
        self.spark.sql(f"CREATE TABLE {table} {' '.join(clauses)}")
        for base_path, partition_dirs in storage.borrowed.items():
            partition_clauses = (
                f"{_partition_spec(d)} LOCATION {_quote_sql_string(f'{base_path}/{d}')}"
                for d in partition_dirs
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")

    def _write(
        self,
        storage: TableStorage,
        df: DataFrame,
        batch_id: int,
        rebalance: bool = True,
    ) -> None:
        if storage.folders == [BATCH_COLUMN]:
            table = self.qualified(storage.table)
            batch_dir = f"{storage.location}/{BATCH_COLUMN}={batch_id}"
            df.select(*storage.columns).write.save(
                batch_dir, storage.file_format, **storage.options
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD PARTITION ({BATCH_COLUMN} = {batch_id})"
            )
            return
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        df = df.hint("rebalance", *storage.partition_by) if rebalance else df
        self._insert(storage, df.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    def _insert(self, storage: TableStorage, df: DataFrame) -> None:
        table = self.qualified(storage.table)
        with default_settings(df.sparkSession, _PARTITIONED_WRITE_CONF):
            df.selectExpr(*storage.escaped(storage.stored_columns)).write.insertInto(
                table
            )
        # Streaming writes use a cloned session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(table)

    def _publish(self, name: str, definition: TableDefinition) -> None:
        ddl_command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {self.qualified(name)} AS {self._query(definition)}"
        )
        self._record(name, definition)
        if definition.commits:
            version = definition.version
            location = definition.storage.location
            _log.info(
                "%s.%s is at version %s, in %s", self.name, name, version, location
            )

    def _record(self, name: str, definition: TableDefinition) -> None:
        self._definitions.write(_normalize_identifier(name), asdict(definition))

    def _replace(
        self, name: str, previous: TableDefinition, definition: TableDefinition
    ) -> None:
        """Publish the definition, then delete the old files, or retire them if from another run."""
        definition = replace(definition, notes={**previous.notes, **definition.notes})
        self._publish(name, definition)
        reused_partitions = definition.storage.borrowed if definition.storage else {}
        self._retire(
            name, definition, self._give_up(previous.storage, reused_partitions)
        )

    def _give_up(
        self, storage: TableStorage | None, reused_partitions: Mapping | None = None
    ) -> list[str]:
        """Drop a storage table and delete its unused files. Return any directories left orphaned."""
        if storage is None or storage.attached:
            return []
        orphaned_dirs = []
        for base_path in [storage.location, *storage.borrowed]:
            if reused_partitions and base_path in reused_partitions:
                unused_dirs = set(self._homes(storage)[base_path]).difference(
                    reused_partitions[base_path]
                )
                orphaned_dirs += self._free(base_path, sorted(unused_dirs))
            else:
                orphaned_dirs += self._free(base_path, [""])
        self.spark.sql(f"DROP TABLE {self.qualified(storage.table)}")
        return orphaned_dirs

    def _free(self, location: str, subpaths: Sequence[str]) -> list[str]:
        folder = Folder(self.spark, location)
        return [
            f"{location}/{p}".rstrip("/")
            for p in subpaths
            if not folder.delete_if_own(p)
        ]

    def _retire(
        self, name: str, definition: TableDefinition, orphaned_dirs: list[str]
    ) -> None:
        if orphaned_dirs:
            _log.warning(
                "no longer used, and left for their owner to delete: %s", orphaned_dirs
            )
            retired_dirs = [*definition.notes.get("retired", []), *orphaned_dirs]
            self._record(
                name,
                replace(
                    definition, notes={**definition.notes, "retired": retired_dirs}
                ),
            )

    def _register_forgotten(self) -> None:
        """Restore catalog entries from definitions; without a metastore they last only one session."""
        defined_names = self._definitions.names()
        registered_names = self._catalog_names() if defined_names else set()
        unregistered = {
            name: self.definition(name)
            for name in defined_names
            if name not in registered_names
        }
        for definition in unregistered.values():
            storage = definition.storage
            if storage and storage.table not in registered_names:
                registered_names.add(storage.table)
                self._register(storage)
                if definition.commits and storage.folders:
                    self.spark.catalog.recoverPartitions(self.qualified(storage.table))
        self._create_views(
            {n: self._query(d) for n, d in unregistered.items() if self._query(d)}
        )

    def _create_views(self, queries: dict[str, str]) -> None:
        """Create views, retrying failures after the rest because views may depend on each other."""
        deferred = {}
        for name, query in queries.items():
            try:
                self.spark.sql(f"CREATE VIEW {self.qualified(name)} AS {query}")
            except AnalysisException:
                deferred[name] = query
                if len(deferred) == len(queries):
                    raise
        if deferred:
            self._create_views(deferred)
