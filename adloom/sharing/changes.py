"""Helpers for replaying a change log of objects and grants into a schema's registry."""

from __future__ import annotations

from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame

from adloom.sharing.entitlements import WHOLE_SCHEMA, Permissions
from adloom.sharing.registry import (
    LIFECYCLE_COLUMNS,
    Recipient,
    Registry,
    ShareChange,
    must_be_refused,
)


def collect_share_changes(log: Permissions) -> list[ShareChange]:
    """Collect the log's additions, removals, grants and revocations in chronological order.

    The log holds only share metadata and is as small as the registry, so it fits on the driver.
    """
    changes = [
        *_records_to_changes("objects", log.objects),
        *_records_to_changes("grants", log.grants),
    ]
    return sorted(changes, key=attrgetter("at", "ends", "kind", "log_id"))


def verify_access_revoked(registry: Registry, changes: list[ShareChange]) -> None:
    """Raise if the latest object removal or grant revocation in ``changes`` is not enforced."""
    last_ended = {change.kind: change.record for change in changes if change.ends}
    if grant := last_ended.get("grants"):
        share = grant["share_name"]
        recipient = Recipient(registry, grant["recipient_name"])
        if share not in registry.shares_of(recipient.name):
            for name in list(registry.contents(share))[:1]:
                with must_be_refused():
                    recipient.find(share, name)
    if removed := last_ended.get("objects"):
        share = removed["share_name"]
        name = removed["object_name"].lower()
        active = registry.contents(share)
        if name not in active and all(
            obj.source_table != WHOLE_SCHEMA for obj in active.values()
        ):
            for recipient_name in registry.holders(share):
                with must_be_refused():
                    Recipient(registry, recipient_name).find(share, name)


def _records_to_changes(kind: str, df: DataFrame) -> list[ShareChange]:
    id_col, start_col, end_col = LIFECYCLE_COLUMNS[kind]
    changes = []
    for record in df.toArrow().to_pylist():
        start: datetime = record[start_col]
        changes.append(ShareChange(kind, record[id_col], start, False, record))
        if record[end_col] is not None:
            end = max(start, record[end_col])
            changes.append(ShareChange(kind, record[id_col], end, True, record))
    return changes
