"""Per-recipient output directories that external tools can read at any time, even after a crash.

Each batch is first written to a staging table that recipients cannot see. Once that write is
committed, each recipient's partition is moved into its directory under the batch number. A retry
moves only the remaining partitions, so deliveries are never partial or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.columns import to_ddl
from adloom.sources.folders import Folder

OUTBOX_TABLE = f"recipient{INTERNAL_SEPARATOR}outbox"


class Deliveries:
    """Reads and writes a schema's ``deliveries/recipient_name=NAME/batch=NUMBER`` directories."""

    def __init__(self, schema: Schema):
        self.schema = schema
        self.location = f"{schema.location}/deliveries"

    def deliver(self, df: DataFrame, batch_id: int) -> None:
        """Publish one batch, partitioned by ``recipient_name``. Batch IDs must be increasing."""
        if not self.schema.definition(OUTBOX_TABLE).holds(batch_id):
            Folder(self.schema.spark, self.location).create()
            self.schema.save(OUTBOX_TABLE, df, ["recipient_name"], version=batch_id)
        definition = self.schema.definition(OUTBOX_TABLE)
        outbox = Folder(self.schema.spark, definition.storage.location)
        for entry in outbox.entries():
            if entry.startswith("recipient_name="):
                outbox.move(
                    entry, f"{self.location}/{entry}/batch={definition.version}"
                )

    def read(self) -> DataFrame:
        """Read all delivered rows across recipients and batches."""
        storage = self.schema.definition(OUTBOX_TABLE).storage
        df = self.schema.spark.read.schema(to_ddl(storage.columns)).parquet(
            self.location
        )
        return df.selectExpr(*storage.unescaped(storage.columns))
