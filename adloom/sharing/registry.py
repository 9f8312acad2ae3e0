"""Manage shares and grants, and read shared objects as a recipient.

Sharing stores a name and a filter; it never copies rows. The metadata is one small JSON document
stored with the schema's tables, so updates are atomic and persist across runs. As DataFrames, the
records match the ``share_objects`` and ``share_grants`` schemas, so every audit also works on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.errors import AccessDenied, DataCheckFailed
from adloom.operators.joins import union_by_name
from adloom.operators.kpis import KPI_TABLE
from adloom.operators.star import FACT_TABLE, exposure_year
from adloom.session import create_literal_df
from adloom.sharing.entitlements import WHOLE_SCHEMA, Permissions, year_matches_pattern
from adloom.sources.catalog import Schema
from adloom.sources.columns import COLUMNS, to_ddl
from adloom.sources.definitions import BATCH_COLUMN
from adloom.sources.files import TableSource
from adloom.sources.folders import JsonDocumentStore
from adloom.sources.keyed import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    VersionedTable,
    read_version,
)

_COLUMNS = {
    "shares": {
        "share_id": "bigint",
        "share_name": "string",
        "comment": "string",
        "owner": "string",
    },
    "objects": COLUMNS["share_objects"],
    "grants": COLUMNS["share_grants"],
}

# The (ID, start timestamp, end timestamp) column names for objects and grants.
LIFECYCLE_COLUMNS = {
    "objects": ("object_id", "added_at", "removed_at"),
    "grants": ("grant_id", "granted_at", "revoked_at"),
}

Records = dict[str, list[dict]]


@dataclass(frozen=True)
class SharedObject:
    """A shared table or view, a slice of one, or (``"*"``) all current and future ones in a schema.

    ``campaign_id`` filters the fact and KPI tables; ``year_like`` filters the fact table.
    ``with_history`` allows time travel and streaming reads.
    """

    source_table: str
    alias: str | None = None
    campaign_id: str | None = None
    year_like: str | None = None
    with_history: bool = False
    hidden_columns: tuple[str, ...] = ()

    @property
    def sliced_by_campaign(self) -> bool:
        """Whether the object filters its table to a single campaign."""
        return self.campaign_id is not None and self.source_table in (
            FACT_TABLE,
            KPI_TABLE,
        )

    @property
    def sliced_by_year(self) -> bool:
        """Whether the object filters its table by a year pattern."""
        return self.year_like is not None and self.source_table == FACT_TABLE

    def tables_in(self, schema: Schema) -> list[SharedObject]:
        """Expand a whole-schema object into one per current table; otherwise return ``[self]``."""
        if self.source_table != WHOLE_SCHEMA:
            return [self]
        return [
            replace(self, source_table=table, alias=table) for table in schema.names()
        ]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Apply the object's row filters and column masks to rows of its source table."""
        if self.sliced_by_campaign:
            df = df.filter(F.col("campaign_id") == self.campaign_id)
        if self.sliced_by_year:
            has_year_col = "exposure_year" in df.columns
            year = (
                F.col("exposure_year")
                if has_year_col
                else exposure_year("exposure_timestamp")
            )
            df = df.filter(year_matches_pattern(year, F.lit(self.year_like)))
        masks = {
            c: F.lit(None).cast(dtype)
            for c, dtype in df.dtypes
            if c in self.hidden_columns
        }
        return df.withColumns(masks)


@dataclass(frozen=True)
class ShareChange:
    """An external log event that activates an object or grant, or deactivates it if ``ends``."""

    kind: str
    log_id: int
    at: datetime
    ends: bool
    record: dict


class Registry:
    """Provider-side registry of one schema's shares. All operations are idempotent."""

    def __init__(self, schema: Schema):
        self.schema = schema
        self._folder = JsonDocumentStore(schema.spark, f"{schema.location}/_sharing")

    def shares(self) -> DataFrame:
        """Return all shares with their comment and owner."""
        return self._table("shares")

    def permissions(self) -> Permissions:
        """Return all objects and grants, including removed and revoked ones."""
        return Permissions(self._table("objects"), self._table("grants"))

    def contents(self, share: str, removed: bool = False) -> dict[str, SharedObject]:
        """Return the share's active objects by name, or its removed ones if ``removed`` is set."""
        return {
            record["object_name"].lower(): _record_to_shared_object(record)
            for record in _filter_records(self._records()["objects"], share_name=share)
            if removed == bool(record["removed_at"])
        }

    def shares_of(self, recipient: str) -> list[str]:
        """Return the names of the shares currently granted to the recipient."""
        grants = _filter_records(
            self._records()["grants"], recipient_name=recipient, revoked_at=None
        )
        return [grant["share_name"] for grant in grants]

    def share_names(self) -> list[str]:
        """Return the names of all shares in creation order."""
        return [record["share_name"] for record in self._records()["shares"]]

    def holders(self, share: str) -> list[str]:
        """Return the sorted names of the recipients with an active grant on the share."""
        grants = _filter_records(
            self._records()["grants"], share_name=share, revoked_at=None
        )
        return sorted({grant["recipient_name"] for grant in grants})

    def create_share(
        self, share: str, comment: str | None = None, owner: str | None = None
    ) -> None:
        """Create the share if it does not exist, and update its comment and owner if provided."""
        with self._editing() as records:
            if not _filter_records(records["shares"], share_name=share):
                _insert(records, "shares", share_name=share)
            (record,) = _filter_records(records["shares"], share_name=share)
            record.update(
                comment=comment or record["comment"], owner=owner or record["owner"]
            )

    def add(self, share: str, *objects: SharedObject) -> None:
        """Add objects to the share. Raise if an alias already refers to a different object."""
        existing = self.contents(share)
        with self._editing(share) as records:
            for shared in map(self._checked, objects):
                if shared.alias not in existing:
                    values = vars(shared) | {
                        "object_name": shared.alias,
                        "added_at": _utc_now_iso(),
                    }
                    _insert(records, "objects", share_name=share, **values)
                if existing.setdefault(shared.alias, shared) != shared:
                    raise ValueError(
                        f"share {share} already has another object {shared.alias}"
                    )

    def remove(self, share: str, name: str) -> None:
        """Soft-delete an object from the share, keeping its record for audits."""
        with self._editing(share) as records:
            matches = _filter_records(
                records["objects"], share_name=share, object_name=name.lower()
            )
            for record in _filter_records(matches, removed_at=None):
                record["removed_at"] = _utc_now_iso()

    def grant(self, share: str, recipient: str) -> None:
        """Grant the recipient read access to the share."""
        with self._editing(share) as records:
            grant_key = {"share_name": share, "recipient_name": recipient}
            if not _filter_records(records["grants"], **grant_key, revoked_at=None):
                _insert(records, "grants", **grant_key, granted_at=_utc_now_iso())

    def revoke(self, share: str, recipient: str) -> None:
        """Revoke the recipient's read access to the share."""
        with self._editing(share) as records:
            grant_key = {"share_name": share, "recipient_name": recipient}
            for record in _filter_records(
                records["grants"], **grant_key, revoked_at=None
            ):
                record["revoked_at"] = _utc_now_iso()

    def offer(self, share: str, recipient: str, *objects: SharedObject) -> Recipient:
        """Create the share if needed, add the objects and grant the recipient access."""
        self.create_share(share)
        self.add(share, *objects)
        self.grant(share, recipient)
        return Recipient(self, recipient)

    def apply(self, changes: Iterable[ShareChange]) -> None:
        """Replay logged changes in order with their original timestamps, creating shares as needed.

        The log is the source of truth, so unlike ``add`` this skips validation. Replaying a change
        that was already applied is a no-op.
        """
        with self._editing() as records:
            for change in changes:
                _, start_col, end_col = LIFECYCLE_COLUMNS[change.kind]
                share, ts = change.record["share_name"], change.at.isoformat()
                if not _filter_records(records["shares"], share_name=share):
                    _insert(records, "shares", share_name=share)
                existing = [
                    r for r in records[change.kind] if r.get("log_id") == change.log_id
                ]
                if change.ends:
                    for record in existing:
                        record[end_col] = record[end_col] or ts
                elif not existing:
                    _insert(
                        records,
                        change.kind,
                        **change.record | {start_col: ts, end_col: None},
                    )
                    records[change.kind][-1]["log_id"] = change.log_id

    def _checked(self, shared: SharedObject) -> SharedObject:
        table = shared.source_table.lower()
        if table != WHOLE_SCHEMA:
            if table not in self.schema.names():
                raise ValueError(f"schema {self.schema.name} has no table {table}")
            if shared.campaign_id is not None and table not in (FACT_TABLE, KPI_TABLE):
                raise ValueError(f"{table} cannot be sliced by campaign")
            if shared.year_like is not None and table != FACT_TABLE:
                raise ValueError(f"{table} cannot be sliced by year")
            if unknown_cols := set(shared.hidden_columns) - set(
                self.schema.table(table).columns
            ):
                raise ValueError(
                    f"{table} has no columns {sorted(unknown_cols)} to hide"
                )
        alias = (shared.alias or table).lower()
        hidden_cols = tuple(shared.hidden_columns)
        return replace(
            shared, source_table=table, alias=alias, hidden_columns=hidden_cols
        )

    def _records(self) -> Records:
        return self._folder.read("registry") or {kind: [] for kind in _COLUMNS}

    @contextmanager
    def _editing(self, share: str | None = None) -> Iterator[Records]:
        """Yield the records and save them unless the block raises. A given ``share`` must exist."""
        records = self._records()
        if share is not None and not _filter_records(
            records["shares"], share_name=share
        ):
            raise ValueError(f"there is no share named {share}")
        yield records
        self._folder.write("registry", records)

    def _table(self, kind: str) -> DataFrame:
        def parse_field(record: dict, name: str):
            is_timestamp = _COLUMNS[kind][name] == "timestamp_ntz" and record[name]
            return (
                datetime.fromisoformat(record[name]) if is_timestamp else record[name]
            )

        rows = (
            tuple(parse_field(r, c) for c in _COLUMNS[kind])
            for r in self._records()[kind]
        )
        return create_literal_df(self.schema.spark, rows, to_ddl(_COLUMNS[kind]))


@dataclass(frozen=True)
class Recipient:
    """A consumer of shares. Every read is authorized against the current registry state."""

    registry: Registry
    name: str

    def objects(self, share: str) -> dict[str, SharedObject]:
        """Return the share's readable objects by name, or an empty dict without an active grant.

        A whole-schema object expands to the schema's current tables. An explicitly shared object
        with the same name takes precedence.
        """
        has_grant = share in self.registry.shares_of(self.name)
        explicit, from_schema = {}, {}
        for name, shared in (
            self.registry.contents(share) if has_grant else {}
        ).items():
            if shared.source_table == WHOLE_SCHEMA:
                from_schema |= {
                    obj.alias: obj for obj in shared.tables_in(self.registry.schema)
                }
            else:
                explicit[name] = shared
        return from_schema | explicit

    def find(self, share: str, name: str, history: bool = False) -> SharedObject:
        """Look up an object by name, checking read access and, if requested, history access."""
        shared = self.objects(share).get(name.lower())
        if shared is None:
            raise AccessDenied(f"{self.name} cannot read {name} in share {share}")
        if history and not shared.with_history:
            raise AccessDenied(f"{name} in share {share} is shared without history")
        return shared

    def read(self, share: str, name: str, version: int | None = None) -> DataFrame:
        """Read an object's current rows, or its rows as of an earlier ``version``."""
        shared = self.find(share, name, history=version is not None)
        return shared.restrict(
            read_version(self.registry.schema, shared.source_table, version)
        )

    def read_all(self, share: str) -> dict[SharedObject, DataFrame]:
        """Read the current rows of every accessible object in the share."""
        return {
            shared: shared.restrict(self.registry.schema.table(shared.source_table))
            for shared in self.objects(share).values()
        }

    def read_changes(
        self, share: str, name: str, from_version: int, to_version: int
    ) -> DataFrame:
        """Read a shared versioned table's net changes in ``(from_version, to_version]``.

        The result has one row per upserted or ``deleted`` key. A row that moves out of the slice
        becomes a key-only delete, and changes outside the slice are omitted.
        """
        shared = self.find(share, name, history=True)
        table = VersionedTable(self.registry.schema, shared.source_table)
        keys = table.key()
        changes = table.net_changes(from_version, to_version)
        if set(keys) & set(shared.hidden_columns):
            raise AccessDenied(
                f"{name} in share {share} hides the key that its changes refer to"
            )
        upserts = shared.restrict(changes.filter(~F.col(DELETED_COLUMN)))
        unmatched = changes.select(*keys, VERSION_COLUMN).join(
            upserts, keys, "left_anti"
        )
        deletes = (
            shared.restrict(table.read(from_version))
            .select(*keys)
            .join(unmatched, keys)
        )
        return union_by_name([upserts, deletes.withColumn(DELETED_COLUMN, F.lit(True))])

    def read_stream(self, share: str, name: str) -> DataFrame:
        """Read an object as a streaming DataFrame, starting from its first version.

        An append-only table streams its rows. A versioned table streams new version numbers;
        use ``read_changes`` to get the changed rows for each.
        """
        shared = self.find(share, name, history=True)
        schema = self.registry.schema
        versioned_table = VersionedTable(schema, shared.source_table)
        if versioned_table.exists():
            return schema.stream(versioned_table.changes).select(
                VERSION_COLUMN, BATCH_COLUMN
            )
        campaign_filter = (
            {"campaign_id": shared.campaign_id} if shared.sliced_by_campaign else {}
        )
        return shared.restrict(schema.stream(shared.source_table, **campaign_filter))


def load_permissions(source: TableSource) -> Permissions:
    """Load the source's object and grant tables, or the registry for a schema that has none."""
    if isinstance(source, Schema) and not source.exists("share_objects"):
        return Registry(source).permissions()
    return Permissions.of(source)


@contextmanager
def must_be_refused() -> Iterator[None]:
    """Fail unless the block raises ``AccessDenied``. Used to verify a share after setup."""
    try:
        yield
    except AccessDenied:
        return
    raise DataCheckFailed("a read that should have been refused went through")


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


def _filter_records(records: list[dict], **filters) -> list[dict]:
    return [
        record for record in records if all(record[k] == v for k, v in filters.items())
    ]


def _insert(records: Records, kind: str, **values) -> None:
    """Insert a record with the next sequential ID. Omitted columns default to null."""
    id_col, *value_cols = _COLUMNS[kind]
    records[kind].append(
        {id_col: len(records[kind]) + 1} | {c: values.get(c) for c in value_cols}
    )


def _record_to_shared_object(record: dict) -> SharedObject:
    return SharedObject(
        record["source_table"],
        record["object_name"],
        record["campaign_id"],
        record["year_like"],
        record["with_history"],
        tuple(record["hidden_columns"] or ()),
    )
