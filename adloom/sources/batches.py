"""Split a table into roughly equal batches by ranges of an integer or timestamp column.

A batch is identified by its boundary (``cut``): an inclusive upper bound, in epoch microseconds for
timestamps. Progress is checkpointed with each ingested batch, so a restarted run can resume.
The checkpoint includes a row count and checksum to detect late-arriving files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.errors import DataCheckFailed
from adloom.functions.time import epoch_micros, from_epoch_micros
from adloom.operators.joins import union_by_name
from adloom.sources.catalog import Schema
from adloom.sources.definitions import TableDefinition
from adloom.sources.scratch import materialize_to_parquet

_MIN_BOUNDARY = -(2**62)
_BOUNDARY_COLUMN = "batch_cut"


class IngestProgress(NamedTuple):
    """Ingestion checkpoint: the high-water mark (``cut``) and cumulative row count and checksum."""

    cut: int | None = None
    rows: int = 0
    checksum: int = 0

    @classmethod
    def of(cls, definition: TableDefinition) -> IngestProgress:
        """Load the progress recorded in a table's metadata."""
        return cls(*definition.notes.get("progress", ()))

    def as_notes(self) -> dict:
        return {"progress": list(self)}


class Batch(NamedTuple):
    """A batch of rows and the progress to record once they are ingested."""

    rows: DataFrame
    progress: IngestProgress


def fingerprint_aggregates(*columns: str) -> tuple[Column, Column]:
    """Return row count and checksum aggregates, both additive across batches."""
    return F.count("*"), F.zeroifnull(F.sum(F.hash(*columns).cast("decimal(10, 0)")))


def compute_batch_boundaries(
    dfs: Iterable[DataFrame], order: str, num_batches: int
) -> list[int]:
    """Compute ascending batch boundaries on the ``order`` column. Empty input gives one empty batch.

    Otherwise, exactly ``num_batches`` boundaries are returned. If a skewed value accounts for
    several batches' worth of rows, some of the preceding batches are small or empty.
    """
    if num_batches < 1:
        raise ValueError("at least one batch is needed")
    values_df = union_by_name(df.select(order) for df in dfs)
    order_expr = (
        epoch_micros(order) if _is_timestamp_column(values_df, order) else F.col(order)
    )
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles, max_value = values_df.agg(
        F.percentile_approx(order_expr, fractions, 100), F.max(order_expr)
    ).first()
    if max_value is None:
        return [_MIN_BOUNDARY]
    boundaries = [max_value]
    for quantile in reversed(quantiles[:-1]):
        boundaries.insert(0, min(quantile, boundaries[0] - 1))
    return boundaries


def has_late_rows(df: DataFrame, order: str, progress: IngestProgress) -> bool:
    """Check whether the input has rows up to the high-water mark that differ from those ingested."""
    if progress.cut is None:
        return False
    count, checksum = (
        df.filter(_at_or_before_boundary(df, order, progress.cut))
        .agg(*fingerprint_aggregates(order))
        .first()
    )
    return count > 0 and (count, checksum) != progress[1:]


def get_pending_batches(
    df: DataFrame, order: str, boundaries: Sequence[int], progress: IngestProgress
) -> dict[int, Batch]:
    """Split the rows past the high-water mark into batches keyed by boundary, in one input scan."""
    if progress.cut is not None:
        df = df.filter(~_at_or_before_boundary(df, order, progress.cut))
        boundaries = [boundary for boundary in boundaries if boundary > progress.cut]
    if not boundaries:
        return {}
    boundary_expr = F.coalesce(
        *(
            F.when(_at_or_before_boundary(df, order, boundary), boundary)
            for boundary in boundaries
        )
    ).cast("bigint")
    batched_df = materialize_to_parquet(
        df.withColumn(_BOUNDARY_COLUMN, boundary_expr), _BOUNDARY_COLUMN
    )
    fingerprints = {
        boundary: totals
        for boundary, *totals in batched_df.groupBy(_BOUNDARY_COLUMN)
        .agg(*fingerprint_aggregates(order))
        .collect()
    }
    batches = {}
    for boundary in boundaries:
        count, checksum = fingerprints.get(boundary, (0, 0))
        progress = IngestProgress(
            boundary, progress.rows + count, progress.checksum + int(checksum)
        )
        batches[boundary] = Batch(
            batched_df.filter(F.col(_BOUNDARY_COLUMN) == boundary).drop(
                _BOUNDARY_COLUMN
            ),
            progress,
        )
    return batches


def get_unmerged_batches(
    df: DataFrame, order: str, num_batches: int, progress: IngestProgress
) -> list[Batch]:
    """Return the pending batches of a log whose merge is idempotent.

    If late rows have arrived at or below the high-water mark, replay the whole log as one batch.
    """
    if has_late_rows(df, order, progress):
        num_batches, progress = 1, IngestProgress()
    new_df = (
        df
        if progress.cut is None
        else df.filter(~_at_or_before_boundary(df, order, progress.cut))
    )
    pending = get_pending_batches(
        df, order, compute_batch_boundaries([new_df], order, num_batches), progress
    )
    return [batch for batch in pending.values() if batch.progress.rows > progress.rows]


class IncrementalLoader:
    """Appends input batches to a table in order, each exactly once.

    Downstream readers depend on that order, so late rows at or below the high-water mark raise an
    error instead of being appended or skipped.
    """

    def __init__(
        self,
        schema: Schema,
        name: str,
        df: DataFrame,
        order: str,
        boundaries: Sequence[int],
    ):
        self.schema, self.name = schema, name
        definition = schema.definition(name)
        progress = IngestProgress.of(definition)
        if progress.cut is None and definition.commits:
            raise ValueError(
                f"{name} was filled in another way, and may hold these rows already"
            )
        if has_late_rows(df, order, progress):
            raise DataCheckFailed(
                f"the input of {name} has changed behind its last {order}"
            )
        self._pending = get_pending_batches(df, order, boundaries, progress)

    def append(
        self, boundary: int, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> bool:
        """Append the batch as the table's next version. Return False if it was already ingested."""
        if boundary not in self._pending:
            return False
        batch_df, progress = self._pending.pop(boundary)
        version = (self.schema.definition(self.name).version or 0) + 1
        batch_df = transform(batch_df) if transform else batch_df
        return self.schema.append(
            self.name, batch_df, version, notes=progress.as_notes()
        )


def _at_or_before_boundary(df: DataFrame, order: str, boundary: int) -> Column:
    return F.col(order) <= (
        from_epoch_micros(F.lit(boundary))
        if _is_timestamp_column(df, order)
        else boundary
    )


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp_ntz"
