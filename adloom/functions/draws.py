"""Deterministic random values derived from a hash of the seed, column name and row number.

Unlike ``rand()``, the values do not depend on partitioning, so task retries and different
cluster sizes produce the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.time import SECOND, instant

_FRACTION_STEPS = 2**53 - 1


def format_padded_id(prefix: str, digits: int, number: Column) -> Column:
    """Return ``prefix`` plus ``number``, zero-padded to at least ``digits`` and never truncated."""
    text = number.cast("string")
    padded = F.when(number < 10**digits, F.lpad(text, digits, "0")).otherwise(text)
    return F.concat(F.lit(prefix), padded)


@dataclass(frozen=True, eq=False)
class UniformSampler:
    """Uniform sampler for one table. Samples with different ``name`` values are independent."""

    seed: int
    table: str
    number: Column

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        row_hash = F.xxhash64(self.number, F.lit(f"{self.seed}/{self.table}/{name}"))
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def real(self, name: str, low: float, high: float) -> Column:
        """Sample a double between ``low`` and ``high``."""
        return (
            self.integer(name, 0, _FRACTION_STEPS) / _FRACTION_STEPS * (high - low)
            + low
        )

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one element of ``values``."""
        index = self.integer(name, 0, len(values) - 1).cast("int")
        return F.get(F.lit(list(values)), index)

    def second(self, name: str, start: datetime, end: datetime) -> Column:
        """Sample a timestamp from ``start`` to ``end``, inclusive, in one-second steps."""
        return instant(start) + F.lit(SECOND) * self.integer(
            name, 0, (end - start) // SECOND
        )

    def phrase(
        self, name: str, word_lists: Sequence[Sequence[str]], sep: str = " "
    ) -> Column:
        """Sample one word from each list and join them in order."""
        words = (
            self.choice(f"{name}/{index}", words)
            for index, words in enumerate(word_lists)
        )
        return F.concat_ws(sep, *words)
