"""Snapshot diffing for tables that have no change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return changed keys with the ``describe_change`` columns and both versions of the row.

    The key must be non-null and unique in each snapshot. The ``old`` and ``new`` structs hold the
    non-key columns, and are null where the row is absent.
    """
    fields = [name for name in old.columns if name not in key_columns]
    before = old.select(*key_columns, F.struct(*fields).alias("old"))
    after = new.select(*key_columns, F.struct(*fields).alias("new"))
    return (
        before.join(after, list(key_columns), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*key_columns, *describe_change(fields), "old", "new")
    )


def describe_change(fields: Sequence[str]) -> tuple[Column, Column]:
    """Derive ``change_kind`` and an update's ``changed_columns`` from the ``old``/``new`` structs."""
    old, new = F.col("old"), F.col("new")
    kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_fields = (
        F.when((kind == "update") & ~old[name].eqNullSafe(new[name]), name)
        for name in fields
    )
    return kind.alias("change_kind"), F.array_compact(F.array(*changed_fields)).alias(
        "changed_columns"
    )
