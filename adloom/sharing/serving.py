"""Serve fact rows to recipients through filtered reads, file manifests or downloads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.time import MICROSECOND, instant
from adloom.operators.star import FACT_PARTITIONS, FACT_TABLE
from adloom.sharing.entitlements import (
    HIDEABLE_COLUMNS,
    Permissions,
    mask_hidden_columns,
)
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.keyed import list_partition_values, stored_rows

_TIMESTAMP_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# CSV escapes quotes by doubling them and preserves newlines and leading/trailing whitespace.
# Null is written as an empty field and an empty string as a pair of quotes.
DOWNLOAD_FORMATS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_FORMAT,
    },
    "json": {"lineSep": "\n", "ignoreNullFields": "false", **_TIMESTAMP_FORMAT},
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class ReadFilter:
    """A reader-supplied filter: a time range (``end`` exclusive) and an arbitrary SQL predicate."""

    start: datetime | None = None
    end: datetime | None = None
    where: str = "true"

    def span(self) -> Column:
        """Build the time range predicate, with year bounds to enable partition pruning."""
        exposure_ts = F.col("exposure_timestamp")
        year = F.col("exposure_year")
        condition = F.lit(True)
        if self.start is not None:
            lower_bound = instant(self.start)
            condition &= (exposure_ts >= lower_bound) & (year >= F.year(lower_bound))
        if self.end is not None:
            upper_bound = instant(self.end - MICROSECOND)
            condition &= (exposure_ts <= upper_bound) & (year <= F.year(upper_bound))
        return condition


def read_filtered_facts(
    schema: Schema,
    permissions: Permissions,
    read_filter: ReadFilter,
    columns: Sequence[str],
    hideable: Sequence[str] = HIDEABLE_COLUMNS,
) -> DataFrame:
    """Return the stored fact rows that each recipient is entitled to and that match the filter.

    Partitions that the filter excludes, or that no recipient can access, are pruned. The collected
    list of readable partitions is bounded by the catalog's partition count. Withheld columns in
    ``hideable`` are masked before filtering, so a predicate cannot leak their values.
    """
    partitions_df = list_partition_values(schema, FACT_TABLE)
    partition_key = F.concat_ws("/", *FACT_PARTITIONS)
    readable_partitions = (
        permissions.entitlements(partitions_df)
        .select(partition_key)
        .distinct()
        .collect()
    )
    facts_df = schema.table(FACT_TABLE).filter(
        read_filter.span() & partition_key.isin([row[0] for row in readable_partitions])
    )
    entitled_df = mask_hidden_columns(
        permissions.entitled_rows(facts_df, partitions_df), hideable
    )
    return (
        entitled_df.filter(read_filter.span())
        .filter(read_filter.where)
        .select("recipient_name", *columns)
    )


def build_file_manifest(schema: Schema, permissions: Permissions) -> DataFrame:
    """List the fact files containing each recipient's rows and flag those it may fetch directly.

    A file is ``fetchable`` if it exposes no restricted data: no withheld columns, no rows from
    other partitions and no rows superseded by a correction. For any other file, the ``row_count``
    rows must be served through ``read_filtered_facts``.
    """
    is_whole_file = F.sum("stored_rows").over(Window.partitionBy("file_path")) == F.col(
        "row_count"
    )
    group_columns = (*FACT_PARTITIONS, "file_path", "file_size")
    files_df = (
        stored_rows(schema, FACT_TABLE)
        .groupBy(*group_columns)
        .agg(
            F.count_if("current").alias("row_count"), F.count("*").alias("stored_rows")
        )
        .withColumn("whole_file", is_whole_file)
        .filter(F.col("row_count") > 0)
    )
    is_fetchable = (F.col("whole_file") & (F.size("withheld_columns") == 0)).alias(
        "fetchable"
    )
    entitled_df = permissions.entitled_rows(
        files_df, list_partition_values(schema, FACT_TABLE)
    )
    return entitled_df.select(
        "recipient_name", *group_columns, "row_count", "withheld_columns", is_fetchable
    )


def write_download(
    schema: Schema,
    rows: DataFrame,
    file_format: str,
    *,
    gzip: bool = False,
    few_files: bool = True,
) -> str:
    """Overwrite the download, partitioned by ``recipient_name``, and return its root path.

    ``few_files`` requires a full shuffle. Without it, each task writes one file per recipient.
    """
    table_name = _download_table_name(file_format)
    options = DOWNLOAD_FORMATS[file_format] | (_GZIP if gzip else {})
    save_kwargs = {
        "file_format": file_format,
        "options": options,
        "rebalance": few_files,
    }
    schema.save(table_name, rows, ["recipient_name"], **save_kwargs)
    return schema.definition(table_name).storage.location


def read_download(schema: Schema, file_format: str) -> DataFrame:
    """Read the download files with their declared schema, failing on malformed records."""
    # Spark's CSV reader also parses a quoted empty string as null unless nullValue is a sentinel
    # that never occurs in the data. An unquoted empty field is null either way.
    return schema.files(
        _download_table_name(file_format), mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def _download_table_name(file_format: str) -> str:
    return f"download{INTERNAL_SEPARATOR}{file_format}"
