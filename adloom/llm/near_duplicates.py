"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

1. Documents are deduplicated by shingle set, so exact duplicates need no pairwise comparisons.
2. The remaining documents are hashed into one LSH bucket per band. Buckets with the same smallest
   member (the *leader*) are merged into a *neighbourhood*, so each document is shuffled a few
   times rather than once per band.
3. Each neighbourhood is split into blocks of bounded size. The unit of work is a *tile*: a single
   block or a pair of blocks. A task prunes the tile's candidate pairs by signature, verifies the
   rest on their full shingle sets, and emits only edges that merge two components.
4. The first pass compares documents within each block, with the leader replicated to every block,
   which connects a large cluster of near-duplicates in linear time. The second pass compares only
   documents outside the neighbourhood's largest component with its other blocks. Every candidate
   pair is therefore either checked or already connected, and pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.components import connected_components, with_component
from adloom.llm.corpus import (
    KEY_TYPE,
    doc_id_from_key,
    select_keyed_texts,
    unwrap_rows,
    wrap_deduplicated_rows,
)
from adloom.llm.minhash import MinHashScheme
from adloom.llm.tasks import map_rows
from adloom.operators.joins import join_broadcast_or_salted
from adloom.sources.scratch import materialize_to_parquet

DOCUMENTS_PER_BLOCK = 256

# When sizing blocks, a document with more shingles than this counts as multiple documents.
_SHINGLES_PER_DOCUMENT = 4096

_TILE_KEYS = ("leader", "low_block", "high_block")
_MEMBER_COLUMNS = ("key", "block", "bands", "n_shingles", "signature")


def find_near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts without words have no shingles and never match. Duplicate rows get
    the same result. ``component_id`` is null only if no row in the component has an id.
    ``block_size`` bounds task memory and does not affect the result.
    """
    sketches, duplicates = _find_duplicate_components(docs, scheme, block_size)
    return with_component(
        sketches.select("key", "n_shingles"), duplicates, "key"
    ).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(F.col("component")).alias("component_id"),
        (F.col("key") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return one unchanged row per group: the document ``find_near_duplicate_groups`` keeps."""
    _, duplicates = _find_duplicate_components(docs, scheme, block_size)
    duplicate_keys = duplicates.select(F.col("node").alias("key"))
    return unwrap_rows(
        wrap_deduplicated_rows(docs).join(duplicate_keys, "key", "left_anti")
    )


def _find_duplicate_components(
    docs: DataFrame, scheme: MinHashScheme, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch and a node-to-component mapping that excludes component roots."""
    texts = select_keyed_texts(docs)
    sketches = materialize_to_parquet(_compute_sketches(texts, scheme))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    first_doc = F.min(F.struct("key", "n_shingles", "signature")).alias("first")
    by_digest = non_empty.groupBy("digest").agg(first_doc, F.count("*").alias("copies"))
    unique_sketches = materialize_to_parquet(
        by_digest.select("digest", "copies", "first.*")
    )

    members = materialize_to_parquet(_build_neighbourhoods(unique_sketches, scheme))
    block_counts = members.groupBy("leader").agg(
        _block_count(F.sum(_document_weight()), block_size).alias("blocks")
    )
    multi_block_leaders = materialize_to_parquet(
        block_counts.filter(F.col("blocks") > 1)
    )
    components = connected_components(
        _find_duplicate_edges(
            _build_diagonal_tiles(members, multi_block_leaders), texts, scheme
        )
    )
    if not multi_block_leaders.isEmpty():
        multi_block_members = join_broadcast_or_salted(
            members, multi_block_leaders.select("leader"), ["leader"], "left_semi"
        )
        tiles = _build_unmatched_tiles(
            materialize_to_parquet(
                with_component(multi_block_members, components, "key")
            ),
            block_size,
        )
        components = connected_components(
            _find_duplicate_edges(tiles, texts, scheme), components
        )

    duplicate_digests = unique_sketches.filter(F.col("copies") > 1).select(
        "digest", F.col("key").alias("original")
    )
    originals = materialize_to_parquet(
        with_component(duplicate_digests, components, "original")
    )
    exact_duplicates = (
        join_broadcast_or_salted(
            non_empty.select("digest", "key"), originals, ["digest"]
        )
        .filter(F.col("key") != F.col("original"))
        .select(F.col("key").alias("node"), "component")
        .distinct()
    )
    return sketches, materialize_to_parquet(components.unionByName(exact_duplicates))


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            shingles = scheme.shingles(text)
            yield key, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), scheme.signature(shingles)

    schema = f"key {KEY_TYPE}, n_shingles bigint, digest binary, signature binary"
    return map_rows(texts, sketch_partition, schema)


def _build_neighbourhoods(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return one row per sketch and ``leader``, with a bitmask of the ``bands`` they collide in."""
    labelled = sketches.select(
        F.xxhash64("digest").alias("label"), "key", "n_shingles", "signature"
    )
    band_rows = scheme.band_rows
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_rows + 1, band_rows)
    )
    bands = F.explode(F.sequence(F.lit(0), F.lit(scheme.bands - 1)))
    bucket_entries = labelled.withColumn("band", bands).select(
        "label", "band", bucket.alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("label").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize_to_parquet(buckets.filter(F.col("n") > 1).drop("n"))
    return (
        join_broadcast_or_salted(bucket_entries, shared_buckets, ["bucket"])
        .groupBy("label", "leader")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
        .join(labelled, "label")
    )


def _document_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)


def _block_count(weight: Column, block_size: int) -> Column:
    return F.ceil(weight / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "label"), n_blocks)


def _build_diagonal_tiles(
    members: DataFrame, multi_block_leaders: DataFrame
) -> DataFrame:
    """Build one tile per block, replicating the leader to every block."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    all_blocks = F.sequence(F.lit(0).cast("bigint"), n_blocks - 1)
    is_leader = F.col("label") == F.col("leader")
    with_blocks = join_broadcast_or_salted(
        members, multi_block_leaders, ["leader"], "left"
    ).withColumn(
        "block",
        F.explode(
            F.when(is_leader, all_blocks).otherwise(F.array(_assign_block(n_blocks)))
        ),
    )
    return with_blocks.withColumns(
        {"low_block": F.col("block"), "high_block": F.col("block")}
    )


def _build_unmatched_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of unmatched documents with every block in its neighbourhood.

    Unmatched documents are those outside the largest component. Their blocks are numbered first.
    """
    component_weights = members.groupBy("leader", "component").agg(
        F.sum(_document_weight()).alias("weight")
    )
    totals = component_weights.groupBy("leader").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("weight"),
    )
    block_counts = totals.select(
        "leader",
        F.col("largest.component").alias("largest"),
        _block_count(F.col("weight") - F.col("largest.weight"), block_size).alias(
            "strays"
        ),
        _block_count(F.col("largest.weight"), block_size).alias("settled"),
    )
    n_unmatched_blocks = F.col("strays")
    n_matched_blocks = F.col("settled")
    is_unmatched = F.col("component") != F.col("largest")
    block = F.when(is_unmatched, _assign_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _assign_block(n_matched_blocks)
    )
    n_paired_blocks = F.when(
        is_unmatched, n_unmatched_blocks + n_matched_blocks
    ).otherwise(n_unmatched_blocks)
    return (
        join_broadcast_or_salted(
            members,
            materialize_to_parquet(block_counts.filter(n_unmatched_blocks > 0)),
            ["leader"],
        )
        .withColumn("block", block)
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_paired_blocks - 1)),
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
    )


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return edges spanning each tile's components, shuffling text only for unpruned candidates."""
    tiles = tiles.select(*_TILE_KEYS, *_MEMBER_COLUMNS)
    candidates = materialize_to_parquet(
        _map_tiles(tiles, scheme, _Tile.contested, tiles.schema.toDDL())
    )
    candidate_keys = materialize_to_parquet(candidates.select("key").distinct())
    candidate_texts = join_broadcast_or_salted(
        texts, candidate_keys, ["key"], "left_semi"
    ).dropDuplicates(["key"])
    with_texts = candidates.join(candidate_texts, "key").select(
        *_TILE_KEYS, *_MEMBER_COLUMNS, "text"
    )
    return materialize_to_parquet(
        _map_tiles(with_texts, scheme, _Tile.links, f"one {KEY_TYPE}, other {KEY_TYPE}")
    )


def _map_tiles(
    tiles: DataFrame,
    scheme: MinHashScheme,
    func: Callable[[_Tile], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(slice(len(_TILE_KEYS)))):
            yield from func(_Tile(list(tile_rows), scheme))

    return map_rows(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        process_partition,
        output_schema,
    )


class _Tile:
    """The rows of one tile, with columns ``_TILE_KEYS``, ``_MEMBER_COLUMNS`` and optional text."""

    def __init__(self, rows: list[tuple], scheme: MinHashScheme):
        self._rows, self._scheme = rows, scheme
        _, low_blocks, high_blocks, self._keys, blocks, bands, sizes, signatures, *_ = (
            zip(*rows, strict=True)
        )
        self._bands = np.array(bands)
        self._sizes = np.array(sizes)
        self._signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(rows), -1
        )
        # Rows on the same side are not compared. In a single-block tile, each row has its own side.
        self._sides = (
            np.arange(len(rows))
            if low_blocks[0] == high_blocks[0]
            else np.array(blocks)
        )

    def contested(self) -> Iterator[tuple]:
        """Return the rows with at least one candidate pair left after signature pruning."""
        has_candidate = np.zeros(len(self._rows), bool)
        for i in range(len(self._rows)):
            if not has_candidate[i] and len(
                candidates := self._survivors(i, self._candidates(i))
            ):
                has_candidate[i] = has_candidate[candidates] = True
        return (self._rows[index] for index in np.flatnonzero(has_candidate))

    def links(self) -> Iterator[tuple]:
        """Verify candidates on their full shingle sets and yield the edges of a spanning forest."""
        get_shingles = cache(lambda index: self._scheme.shingles(self._rows[index][-1]))
        components = np.arange(len(self._rows))
        for i in range(1, len(self._rows)):
            candidates = self._survivors(i, self._candidates(i)[:i])
            while len(candidates):
                j, candidates = int(candidates[0]), candidates[1:]
                if self._scheme.is_link(get_shingles(i), get_shingles(j)):
                    yield self._keys[i], self._keys[j]
                    components[components == components[j]] = i
                    candidates = candidates[components[candidates] != i]

    def _candidates(self, index: int) -> np.ndarray:
        """Return a mask of rows that share a bucket with row ``index`` and pass the size filter."""
        size = self._sizes[index]
        size_ratios = np.minimum(self._sizes, size) / np.maximum(self._sizes, size)
        return (
            (self._bands & self._bands[index] != 0)
            & (self._sides != self._sides[index])
            & (size_ratios >= self._scheme.threshold)
        )

    def _survivors(self, index: int, is_candidate: np.ndarray) -> np.ndarray:
        return self._scheme.survivors(
            self._signatures, index, np.flatnonzero(is_candidate)
        )
