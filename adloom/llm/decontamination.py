"""Benchmark contamination detection using a prefix-filtered set join.

A benchmark window is a set of word shingles, ordered by ascending corpus frequency. A text that
contains the window contains all of its shingles, so a prefix of one shingle is sufficient. Only
the rarest shingle is indexed, which keeps common phrases out of the join. Candidate matches are
filtered by length and position, then verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from adloom.llm.expressions import (
    evaluate_once,
    tokenize_ascii_lower,
    shingle_hash,
    shingle_hashes,
)
from adloom.operators.joins import join_broadcast_or_salted
from adloom.session import broadcast_if_small
from adloom.sources.scratch import materialize_to_parquet

WINDOW_WORDS = 10

_SHINGLE_WORDS = 3
# Maximum number of hash buckets in the broadcast set used to prefilter shingles.
_PREFILTER_BUCKETS = 2**22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the spans in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. Punctuation and ASCII case are ignored.

    Returns ``doc_id``, ``n_words``, ``spans`` (zero-based ``start`` and ``length``, in words),
    ``n_hit`` (number of words covered by the spans) and ``item_ids`` (sorted strings).
    Null text in either input is treated as empty. Duplicate documents each produce a row, while
    duplicate items count once. Items with a null ID still match but are omitted from ``item_ids``.
    """
    doc_lengths = select_keyed_texts(docs).select(
        "key", F.size(tokenize_ascii_lower(F.col("text"))).alias("n_words")
    )
    matches = _find_benchmark_matches(docs, benchmark, window_words)
    spans = F.coalesce("spans", F.array())
    positions = F.transform(
        spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    )
    return join_broadcast_or_salted(doc_lengths, matches, ["key"], "left").select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        F.col("n_words").cast("bigint"),
        F.size(F.array_distinct(F.flatten(positions))).cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that ``find_contamination`` would flag and return the rest unchanged."""
    contaminated = _find_benchmark_matches(docs, benchmark, window_words).select("key")
    return unwrap_rows(
        join_broadcast_or_salted(wrap_rows(docs), contaminated, ["key"], "left_anti")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``spans`` and ``item_ids`` for each contaminated document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    words = evaluate_once(tokenize_ascii_lower(F.col("text"))).alias("words")
    corpus = select_keyed_texts(docs).select("key", words)
    windows = materialize_to_parquet(_build_benchmark_windows(benchmark, window_words))
    # A window below the shingle size forms one shorter shingle, so the corpus needs that size too.
    shingle_size = F.least(F.size("window"), F.lit(_SHINGLE_WORDS))
    sizes = sorted(
        size for (size,) in windows.select(shingle_size).distinct().collect()
    )
    shingles = _explode_shingles(corpus, sizes or [_SHINGLE_WORDS])
    prefixes = materialize_to_parquet(_select_rarest_shingles(windows, shingles))

    # On the probe side, keep only the words that a window containing the shingle could cover.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    probe_df = _prefilter_shingles(shingles, prefixes).select(
        "key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    is_match = F.slice("context", start - context_start + 1, length) == F.col("window")
    span = F.struct(start.alias("start"), length.alias("length"))
    return materialize_to_parquet(
        probe_df.join(broadcast_if_small(prefixes), "shingle")
        .filter(F.when(in_bounds, is_match))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` of words with the ``item_ids`` that contain it."""
    words = evaluate_once(tokenize_ascii_lower(text_or_empty())).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _explode_shingles(corpus: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode to one row per ``position`` and ``shingle``. The result is never materialized."""
    positions = corpus.select("*", F.posexplode("words").alias("position", "word"))
    hashes = [shingle_hash(F.col("words"), F.col("position"), size) for size in sizes]
    return positions.withColumn("shingle", F.explode(F.array(*hashes)))


def _select_rarest_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``, if it occurs in the corpus."""
    exploded = F.posexplode(shingle_hashes(F.col("window"), _SHINGLE_WORDS)).alias(
        "offset", "shingle"
    )
    window_shingles = windows.select("window", exploded)
    counts = (
        _prefilter_shingles(corpus_shingles, window_shingles).groupBy("shingle").count()
    )
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    return (
        window_shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("window", "rarest.shingle", "rarest.offset")
        .join(windows, "window")
    )


def _prefilter_shingles(shingles: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Drop most non-target shingles before any shuffle, with no false negatives."""
    buckets = target_shingles.select(_prefilter_bucket().alias("slot")).distinct()
    return shingles.join(
        F.broadcast(buckets), _prefilter_bucket() == F.col("slot"), "left_semi"
    )


def _prefilter_bucket() -> Column:
    return F.pmod("shingle", F.lit(_PREFILTER_BUCKETS))
