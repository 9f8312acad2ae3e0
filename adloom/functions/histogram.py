"""Exact means and percentiles over a histogram of (value, count) rows.

Counting by value first is a regular aggregation with map-side combining, so each group is
reduced to its distinct values before sorting, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Histogram:
    """The value and weight column names of a histogram. Null values are ignored."""

    value: str
    weight: str

    def ranks(self, group_cols: Sequence[str]) -> dict[str, Column]:
        """Return the cumulative and total weights for ``percentile``; add via ``withColumns``."""
        window = Window.partitionBy(*group_cols).orderBy(self.value)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            f"{self.weight}_so_far": F.sum(self._known_weight()).over(
                cumulative_window
            ),
            f"{self.weight}_in_group": F.sum(self._known_weight()).over(full_window),
        }

    def percentile(self, percent: int) -> Column:
        """Aggregate to the value at rank ``ceil(percent / 100 * n)``, without interpolation."""
        cumulative = F.col(f"{self.weight}_so_far")
        total = F.col(f"{self.weight}_in_group")
        return F.min(F.when(cumulative * 100 >= total * percent, F.col(self.value)))

    def mean(self) -> Column:
        """Aggregate to the weighted mean, or null if all values are null."""
        weighted_sum = F.sum(F.col(self.value).cast("double") * F.col(self.weight))
        return F.try_divide(weighted_sum, F.sum(self._known_weight()))

    def _known_weight(self) -> Column:
        return F.when(F.col(self.value).isNotNull(), F.col(self.weight))
