"""Helpers for applying Python functions to Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import adloom

Batches = Iterator[pa.RecordBatch]

# Approximate amount of text a task splits into words or converts to Python objects at a time.
_SLICE_BYTES = 4 * 2**20
_ROW_BATCH_SIZE = 256

_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Results must match ``output_schema``."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, output_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferred in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(batches: Batches) -> Batches:
        results = []
        for result in func(_batches_to_rows(batches)):
            results.append(result)
            if len(results) == _ROW_BATCH_SIZE:
                yield _rows_to_batch(results, arrow_schema)
                results = []
        if results:
            yield _rows_to_batch(results, arrow_schema)

    return map_batches(df, process_partition, output_schema)


def slice_text_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries into slices holding a few megabytes of ``text``."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, lengths = np.unique(
            np.cumsum(text_sizes) // _SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def _batches_to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            columns = batch.slice(start, _ROW_BATCH_SIZE).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )


def _ship_library(sc: SparkContext) -> None:
    """Distribute this package to the executors once, so it does not need to be installed there."""
    package_dir = Path(adloom.__file__).parent
    archive = Path(SparkFiles.getRootDirectory(), "library", "adloom-library.zip")
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive the launcher shipped.
        if archive.exists() or not package_dir.is_dir():
            return
        archive.parent.mkdir()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        sc.addPyFile(str(archive))
