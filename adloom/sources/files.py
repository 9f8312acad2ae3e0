"""Read Parquet input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from adloom.errors import SchemaMismatch
from adloom.sources.columns import COLUMNS, to_ddl


class TableSource(Protocol):
    """A source that resolves tables by name, such as an InputFolder, Schema or SparkSession."""

    def table(self, name: str, /) -> DataFrame:
        """Return the named table as a DataFrame."""


@dataclass(frozen=True)
class InputFolder:
    """A directory of input tables, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to the table's Parquet file or directory."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema and column order."""
        return self.spark.read.schema(to_ddl(COLUMNS[name])).parquet(self.path(name))

    def verify(self, name: str) -> None:
        """Raise if a declared column has the wrong type or is missing (and would be read as null)."""
        stored_dtypes = self.spark.read.parquet(self.path(name)).dtypes
        actual_types = {column.lower(): dtype for column, dtype in stored_dtypes}
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in COLUMNS[name].items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.path(name)}: {'; '.join(mismatches)}")
