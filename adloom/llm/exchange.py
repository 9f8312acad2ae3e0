"""Exchange clustering of words into classes that maximize the corpus's bigram likelihood.

Under a class bigram model the log-likelihood is, up to a constant, the sum of ``n log n`` over
the class bigram counts minus twice that over the class counts (Martin, Liermann and Ney, 1998).
The exchange step moves a word to the class with the largest likelihood gain.

Each task evaluates moves for its words against the previous round's class counts. Only a third
of the words may move per round, so concurrent moves rarely cancel out (Uszkoreit and
Brants, 2008). The result does not depend on how the words are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.tasks import Batches, map_batches
from adloom.sources.scratch import materialize_to_parquet

_ROUNDS_PER_SWEEP = 3


def exchange_classes(
    bigrams: DataFrame, n_symbols: int, n_classes: int, sweeps: int, min_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster symbols and return their class assignments and the class bigram count matrix.

    ``bigrams`` has one row per (``left``, ``right``) symbol pair with its ``count``; every symbol
    must occur equally often on both sides. Each sweep considers one move for every symbol that
    occurs at least ``min_count`` times. Returns the highest-likelihood assignment found.
    """
    contexts = materialize_to_parquet(_build_contexts(bigrams, n_symbols))
    classes = np.arange(n_symbols) % n_classes
    matrix = _count_class_bigrams(contexts, classes, n_classes)
    best = classes, matrix
    for round_number in range(sweeps * _ROUNDS_PER_SWEEP):
        is_active = (
            F.col("symbol") % _ROUNDS_PER_SWEEP == round_number % _ROUNDS_PER_SWEEP
        )
        candidates = contexts.filter(is_active & (F.col("occurrences") >= min_count))
        classes = _reassign_classes(candidates, classes, matrix)
        matrix = _count_class_bigrams(contexts, classes, n_classes)
        if log_likelihood(matrix) > log_likelihood(best[1]):
            best = classes, matrix
    return best


def log_likelihood(matrix: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return float(_n_log_n(matrix).sum() - 2 * _n_log_n(matrix.sum(axis=1)).sum())


def find_best_class(
    matrix: np.ndarray,
    current: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Return the maximum-likelihood class for a symbol, holding all other assignments fixed.

    ``outgoing`` and ``incoming`` count its successors and predecessors by class. Both exclude
    ``self_loops``, the number of times the symbol follows itself.
    """
    remaining = matrix.copy()
    remaining[current] -= outgoing
    remaining[:, current] -= incoming
    remaining[current, current] -= self_loops

    def compute_gain(counts: np.ndarray, delta: np.ndarray | float) -> np.ndarray:
        return _n_log_n(counts + delta) - _n_log_n(counts)

    diagonal = remaining.diagonal()
    has_outgoing = outgoing > 0
    has_incoming = incoming > 0
    gains = (
        compute_gain(remaining[:, has_outgoing], outgoing[has_outgoing]).sum(axis=1)
        + compute_gain(remaining.T[:, has_incoming], incoming[has_incoming]).sum(axis=1)
        + compute_gain(diagonal, outgoing + incoming + self_loops)
        - compute_gain(diagonal, outgoing)
        - compute_gain(diagonal, incoming)
        - 2
        * compute_gain(remaining.sum(axis=1) + incoming, outgoing.sum() + self_loops)
    )
    return int(gains.argmax()) if gains.max() > gains[current] else current


def _build_contexts(bigrams: DataFrame, n_symbols: int) -> DataFrame:
    """Build one row per symbol with its ``neighbours`` and their ``counts``.

    Each neighbour appears at most twice, once per side. Predecessor IDs are offset by
    ``n_symbols``.
    """
    directed_pairs = F.array(
        F.struct(F.col("left").alias("symbol"), F.col("right").alias("neighbour")),
        F.struct(
            F.col("right").alias("symbol"),
            (F.col("left") + n_symbols).alias("neighbour"),
        ),
    )
    return (
        bigrams.select(F.inline(directed_pairs), "count")
        .repartition("symbol")
        .groupBy("symbol")
        .agg(
            F.collect_list("neighbour").alias("neighbours"),
            F.collect_list("count").alias("counts"),
            (F.sum("count") / 2).alias("occurrences"),
        )
    )


def _iter_neighbour_counts(
    batches: Batches, classes: np.ndarray, n_classes: int
) -> Iterator[tuple]:
    """Yield ``(symbol, outgoing, incoming, self_loops)`` per row; see ``find_best_class``."""
    bins = np.concatenate([classes, classes + n_classes])
    for batch in batches:
        columns = batch["symbol"].to_pylist(), batch["neighbours"], batch["counts"]
        for symbol, *lists in zip(*columns, strict=True):
            neighbours, counts = (values.values.to_numpy() for values in lists)
            not_self = neighbours % len(classes) != symbol
            class_counts = np.bincount(
                bins[neighbours[not_self]], counts[not_self], 2 * n_classes
            )
            yield symbol, *np.split(class_counts, 2), counts[neighbours == symbol].sum()


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_per_partition(batches: Batches) -> Batches:
        matrix = np.zeros((n_classes, n_classes))
        for symbol, outgoing, _, self_loops in _iter_neighbour_counts(
            batches, classes, n_classes
        ):
            matrix[classes[symbol]] += outgoing
            matrix[classes[symbol], classes[symbol]] += self_loops
        yield pa.record_batch({"cells": [matrix.ravel()]})

    partial_counts = map_batches(
        contexts, count_per_partition, "cells array<double>"
    ).toArrow()["cells"]
    cells = partial_counts.combine_chunks().flatten().to_numpy()
    return cells.reshape(-1, n_classes, n_classes).sum(axis=0)


def _reassign_classes(
    candidates: DataFrame, classes: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    def assign_classes(batches: Batches) -> Batches:
        assignments = {
            symbol: find_best_class(matrix, int(classes[symbol]), *neighbour_counts)
            for symbol, *neighbour_counts in _iter_neighbour_counts(
                batches, classes, len(matrix)
            )
        }
        if assignments:
            yield pa.record_batch(
                {"symbol": list(assignments), "chosen": list(assignments.values())}
            )

    updates = map_batches(
        candidates, assign_classes, "symbol bigint, chosen bigint"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[updates["symbol"].to_numpy()] = updates["chosen"].to_numpy()
    return new_classes


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
