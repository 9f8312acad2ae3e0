"""Text scoring with a Brown class-based bigram model.

A token's probability is P(class | previous class) * P(token | class). Frequent words are
clustered individually. All other words, including out-of-vocabulary ones, are bucketed by suffix
and clustered per bucket, because their own contexts are too sparse to be reliable.

Exact counts are kept for all training words, regardless of vocabulary size. A bounded number of
the most frequent words are looked up in a broadcast variable, and the rest through a join.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import select_texts
from adloom.llm.exchange import exchange_classes
from adloom.llm.tasks import Batches, map_batches, slice_text_batches
from adloom.llm.words import TokenizedTexts, get_most_frequent, lag_token_values
from adloom.operators.joins import join_broadcast_or_salted
from adloom.sources.scratch import materialize_to_parquet

_SUFFIX_CHARS = 2
_SUFFIX_BUCKETS = 1024
_MAX_BROADCAST_WORD_BYTES = 64

_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double,"
    " rare_words array<string>"
)


@dataclass(frozen=True)
class ClassModelSettings:
    """Training parameters for the class model."""

    n_classes: int = 64
    # Maximum number of frequent words to cluster individually, subject to min_cluster_count.
    clustered_words: int = 8192
    min_cluster_count: int = 50
    sweeps: int = 3
    # Additive smoothing, applied to every word and to one unseen word per suffix bucket.
    smoothing: float = 0.1
    # Only controls which words are looked up in the broadcast. Does not affect scores.
    broadcast_words: int = 2**18


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words``, of which the first ``n_clustered`` each have their own symbol.

    A symbol is the unit of clustering: one of those words, or a suffix bucket of other words.
    """

    words: pa.Array
    counts: np.ndarray
    n_clustered: int

    @property
    def n_symbols(self) -> int:
        return self.n_clustered + _SUFFIX_BUCKETS

    def look_up(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and training count (zero if it is not in the lexicon)."""
        ranks = tokens.ranks_in(self.words)
        suffix_symbols = self.n_clustered + _get_suffix_buckets(tokens.distinct)
        symbols = np.where(ranks < self.n_clustered, ranks, suffix_symbols)
        return symbols[tokens.codes], np.append(self.counts, 0)[ranks][tokens.codes]


@dataclass(frozen=True)
class ClassModel:
    """A trained model over whitespace-delimited tokens (A-Z lowercased) and an end token."""

    vocabulary: DataFrame
    lexicon: Broadcast[Lexicon]
    classes: np.ndarray
    class_bigrams: np.ndarray
    # Number of distinct training words per symbol.
    symbol_words: np.ndarray
    smoothing: float

    @property
    def train_tokens(self) -> int:
        return int(self.class_bigrams.sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, including duplicates.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability), ``perplexity`` and ``unigram_score`` (a baseline with the same counts and
        smoothing but no classes). Null or empty text is scored as a single end token.
        """
        row_id = F.monotonically_increasing_id()
        partial_df = materialize_to_parquet(
            self._partial_scores(docs).withColumn("row", row_id)
        )
        rare_df = partial_df.select("row", F.explode("rare_words").alias("word"))
        seen_df = (
            join_broadcast_or_salted(rare_df, self.vocabulary, ["word"])
            .groupBy("row")
            .agg(
                F.count("*").alias("n_seen"),
                F.sum(F.log10(1 + F.col("count") / self.smoothing)).alias("log_seen"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("log_seen")
        normalizer = self.train_tokens + self.smoothing * (
            int(self.symbol_words.sum()) + 1
        )
        score = log_counts + F.col("log_classes")
        return partial_df.join(seen_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
            (log_counts - F.col("n_tokens") * float(np.log10(normalizer))).alias(
                "unigram_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def log_class_factors(self) -> np.ndarray:
        """Return log10(transition probability / next class's emission mass) per class pair.

        The matrix is indexed by previous and next class. Adding the log of a word's smoothed count
        gives its log probability. Transitions use Witten-Bell interpolation with class frequencies.
        """
        counts = self.class_bigrams
        has_unseen_word = np.arange(len(self.classes)) >= self.lexicon.value.n_clustered
        class_sizes = np.bincount(
            self.classes, self.symbol_words + has_unseen_word, len(counts)
        )
        mass = np.maximum(
            counts.sum(axis=0) + self.smoothing * class_sizes, np.finfo(float).eps
        )
        n_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        totals = counts.sum(axis=1, keepdims=True)
        return np.log10(
            (counts + n_successors * mass / mass.sum()) / (totals + n_successors) / mass
        )

    def _partial_scores(self, docs: DataFrame) -> DataFrame:
        """Compute scores that treat non-broadcast words as unseen, listing them in ``rare_words``."""
        lexicon = self.lexicon
        classes = self.classes
        smoothing = self.smoothing
        factors = self.log_class_factors()

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                tokens = _tokenize_batch(batch)
                symbols, counts = lexicon.value.look_up(tokens)
                token_classes = classes[symbols]
                is_rare = counts == 0
                n_rare = tokens.sums(is_rare.astype(np.int64))
                rare_words = tokens.distinct.take(tokens.codes[is_rare])
                rare_offsets = np.append(0, np.cumsum(n_rare)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokens.lengths,
                        "n_known": tokens.lengths - n_rare,
                        "log_counts": tokens.sums(np.log10(counts + smoothing)),
                        "log_classes": tokens.sums(
                            factors[lag_token_values(token_classes), token_classes]
                        ),
                        "rare_words": pa.ListArray.from_arrays(
                            rare_offsets, rare_words
                        ),
                    }
                )

        return map_batches(select_texts(docs), score_batches, _PARTIAL_SCORES_SCHEMA)


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Count words and bigrams across all rows, including duplicates, and cluster the words.

    Empty input produces a model that assigns equal probability to all tokens.
    """
    texts = select_texts(docs).select("text")
    vocabulary = materialize_to_parquet(_count_words(texts))
    lexicon = _build_lexicon(vocabulary, settings)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    classes, class_bigrams = exchange_classes(
        _count_symbol_bigrams(texts, lexicon_bc),
        lexicon.n_symbols,
        settings.n_classes,
        settings.sweeps,
        settings.min_cluster_count,
    )
    symbol_words = _count_words_per_symbol(vocabulary, lexicon)
    return ClassModel(
        vocabulary, lexicon_bc, classes, class_bigrams, symbol_words, settings.smoothing
    )


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(batch["text"]))


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    checksums = [
        zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(checksums, np.int64)[suffixes.indices.to_numpy()] % _SUFFIX_BUCKETS


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for tokens in map(_tokenize_batch, slice_text_batches(batches)):
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partial_counts = map_batches(texts, count_per_batch, "word string, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(vocabulary: DataFrame, settings: ClassModelSettings) -> Lexicon:
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    top_words = get_most_frequent(
        short_words, "word", max(settings.broadcast_words, settings.clustered_words)
    )
    counts = top_words["count"].to_numpy()
    cutoff_count = counts[settings.clustered_words :].max(initial=0)
    is_clustered = (counts > cutoff_count) & (counts >= settings.min_cluster_count)
    return Lexicon(top_words["word"].combine_chunks(), counts, int(is_clustered.sum()))


def _count_symbol_bigrams(texts: DataFrame, lexicon: Broadcast[Lexicon]) -> DataFrame:
    n_symbols = lexicon.value.n_symbols

    def count_per_batch(batches: Batches) -> Batches:
        for tokens in map(_tokenize_batch, slice_text_batches(batches)):
            symbols, _ = lexicon.value.look_up(tokens)
            pairs, counts = np.unique(
                lag_token_values(symbols) * n_symbols + symbols, return_counts=True
            )
            left, right = (
                side.astype(np.int32) for side in np.divmod(pairs, n_symbols)
            )
            yield pa.record_batch({"left": left, "right": right, "count": counts})

    partial_counts = map_batches(
        texts, count_per_batch, "left int, right int, count bigint"
    )
    return partial_counts.groupBy("left", "right").agg(F.sum("count").alias("count"))


def _count_words_per_symbol(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    suffix_bucket = (
        F.crc32(F.right("word", F.lit(_SUFFIX_CHARS)).cast("binary")) % _SUFFIX_BUCKETS
    )
    bucket_sizes = np.zeros(_SUFFIX_BUCKETS, np.int64)
    for bucket, n_words in vocabulary.groupBy(suffix_bucket).count().collect():
        bucket_sizes[bucket] = n_words
    clustered_words = lexicon.words[: lexicon.n_clustered]
    bucket_sizes -= np.bincount(
        _get_suffix_buckets(clustered_words), minlength=_SUFFIX_BUCKETS
    )
    return np.concatenate([np.ones(len(clustered_words), np.int64), bucket_sizes])
