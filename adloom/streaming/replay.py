"""Backfill a streaming job's tables by replaying historical events through the job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from adloom.session import run_concurrently
from adloom.sources.batches import IncrementalLoader, compute_batch_boundaries
from adloom.sources.catalog import INTERNAL_SEPARATOR, Schema
from adloom.sources.definitions import BATCH_COLUMN
from adloom.streaming.job import StreamJob


def replay_batches(
    schema: Schema,
    name: str,
    source_dfs: Sequence[DataFrame],
    make_job: Callable[..., StreamJob],
    num_batches: int = 3,
    order_column: str = "received_at",
) -> None:
    """Load the sources into staging tables for ``name`` in batches, running the job after each.

    All sources share the same batch boundaries, based on arrival time by default, and ``make_job``
    receives one stream per source. The job stops after every batch and resumes from its checkpoint,
    as it would under a scheduler. Each source is read twice, regardless of the number of batches.
    """
    spark = schema.spark
    boundaries = compute_batch_boundaries(source_dfs, order_column, num_batches)

    def create_loader(index: int) -> IncrementalLoader:
        return IncrementalLoader(
            schema,
            f"{name}{INTERNAL_SEPARATOR}inbox{index}",
            source_dfs[index],
            order_column,
            boundaries,
        )

    def stage_batch(boundary: int, loader: IncrementalLoader) -> DataFrame:
        loader.append(boundary)
        is_committed = schema.definition(loader.name).batch_filter()
        return schema.stream(loader.name).filter(is_committed).drop(BATCH_COLUMN)

    loaders = run_concurrently(spark, create_loader, range(len(source_dfs)))
    for boundary in boundaries:
        make_job(
            *run_concurrently(spark, partial(stage_batch, boundary), loaders)
        ).catch_up()
