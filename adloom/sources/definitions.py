"""Metadata that a schema persists for each of its tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

BATCH_COLUMN = "load_batch"

# Spark reads two partition values back as null: the empty string and its null sentinel. Strings
# that are empty or start with the escape prefix are therefore stored with that prefix prepended.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE = "__"


@dataclass(frozen=True)
class Commit:
    """A completed write: the table version it created and the batch ID of its rows."""

    version: int
    batch: int
    committed_at: str | None = None


@dataclass(frozen=True)
class TableStorage:
    """The underlying catalog table that holds a table's data files.

    Partitions unchanged by a rewrite are reused in place: ``borrowed`` maps each previous storage
    location to its reused partition directories.
    """

    table: str
    location: str
    columns: dict[str, str]
    partition_by: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    attached: bool = False
    borrowed: dict[str, list[str]] = field(default_factory=dict)

    @property
    def batched(self) -> bool:
        """Whether rows have a batch ID. Attached inputs and text exports do not."""
        return self.file_format == "parquet" and not self.attached

    @property
    def folders(self) -> list[str]:
        """The physical partition columns. Unpartitioned batched tables use the batch column."""
        return self.partition_by or ([BATCH_COLUMN] if self.batched else [])

    @property
    def stored_columns(self) -> dict[str, str]:
        """All stored columns and their types, with partition columns last."""
        dtypes = self.columns | ({BATCH_COLUMN: "bigint"} if self.batched else {})
        data_columns = [name for name in dtypes if name not in self.folders]
        return {name: dtypes[name] for name in [*data_columns, *self.folders]}

    def escaped(self, column_names: Iterable[str]) -> list[str]:
        """Return SQL expressions for the columns, escaping string partition values for writing."""
        template = (
            "if(`{0}` = '' OR startswith(`{0}`, '{1}'), '{1}' || `{0}`, `{0}`) AS `{0}`"
        )
        return [self._recoded(name, template) for name in column_names]

    def unescaped(self, column_names: Iterable[str]) -> list[str]:
        """Return SQL expressions for the columns, unescaping string partition values for reading."""
        template = "if(startswith(`{0}`, '{1}'), substr(`{0}`, length('{1}') + 1), `{0}`) AS `{0}`"
        return [self._recoded(name, template) for name in column_names]

    @staticmethod
    def escapes_any(partition_dirs: Iterable[str]) -> bool:
        """Check whether any of the partition directory names contains an escaped value."""
        values = (
            part.partition("=")[2]
            for path in partition_dirs
            for part in path.split("/")
        )
        return any(
            value.startswith(_ESCAPE) and value != NULL_PARTITION_VALUE
            for value in values
        )

    def _recoded(self, name: str, template: str) -> str:
        is_string_partition = (
            name in self.partition_by and self.columns[name] == "string"
        )
        return template.format(name, _ESCAPE) if is_string_partition else f"`{name}`"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata for a saved table, attached input files, or a view (``query``).

    Versions up to ``settled`` count as committed even if ``commits`` no longer lists them.
    ``next_batch`` is incremented before each append, so a retry never reuses the batch ID of an
    interrupted write. A ``versioned`` view exposes the latest of several stored versions.
    """

    storage: TableStorage | None = None
    query: str | None = None
    commits: list[Commit] = field(default_factory=list)
    settled: int | None = None
    next_batch: int = 0
    notes: dict = field(default_factory=dict)
    versioned: bool = False

    @classmethod
    def parse(cls, document: dict) -> TableDefinition:
        """Deserialize a definition from the output of ``dataclasses.asdict``."""
        storage = document["storage"] and TableStorage(**document["storage"])
        commits = [Commit(**commit) for commit in document["commits"]]
        return cls(**document | {"storage": storage, "commits": commits})

    @property
    def version(self) -> int | None:
        """The latest committed version, if any."""
        return self.commits[-1].version if self.commits else self.settled

    @property
    def is_saved(self) -> bool:
        """Whether the table's files were written by this library."""
        return self.storage is not None and not self.storage.attached

    @property
    def has_history(self) -> bool:
        """Whether the table has earlier versions that an overwrite would discard."""
        return len(self.commits) > 1 or (self.query is not None and self.versioned)

    def holds(self, version: int) -> bool:
        """Check whether ``version`` has been committed."""
        if self.settled is not None and version <= self.settled:
            return True
        return any(commit.version == version for commit in self.commits)

    def batch_filter(self, version: int | None = None) -> str:
        """Build a SQL predicate matching only committed batches up to ``version``."""
        if not self.storage.batched:
            return "true"
        batch_ids = [
            c.batch for c in self.commits if version is None or c.version <= version
        ]
        if not batch_ids:
            return "false"
        condition = f"{BATCH_COLUMN} BETWEEN {batch_ids[0]} AND {batch_ids[-1]}"
        uncommitted_ids = sorted(
            set(range(batch_ids[0], batch_ids[-1])).difference(batch_ids)
        )
        if uncommitted_ids:
            condition += (
                f" AND {BATCH_COLUMN} NOT IN ({', '.join(map(str, uncommitted_ids))})"
            )
        return condition
