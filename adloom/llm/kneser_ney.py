"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, with pooled counts.

Independently fitted models differ on rare words due to sampling noise, which overwhelms the few
informative n-grams. An n-gram therefore keeps per-class counts only if it is strongly associated
with toxic text. All other n-grams use pooled counts in both models, and both models back off to
the same pooled word distribution. Words too rare to estimate individually are pooled by stem, so
inflections of the same toxic term share their counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.tasks import Batches, map_batches, slice_text_batches
from adloom.llm.words import TokenizedTexts, get_most_frequent, lag_token_values
from adloom.sources.scratch import materialize_to_parquet

# Row indices of the per-class arrays, and the label values of the ``toxic`` column.
ORDINARY, TOXIC = 0, 1

_MAX_WORD_BYTES = 64
# A stem is a word prefix followed by a marker that cannot appear in a word.
_STEM_CHARS = 5
_STEM_MARK = "-"
_COUNT_COLUMNS = ("count", "toxic_count", "texts", "toxic_texts")
_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)


@dataclass(frozen=True)
class KneserNeySettings:
    """Training parameters. ``max_words`` and ``max_bigrams`` bound the broadcast size."""

    discount: float = 0.75
    # Words below this document frequency are replaced by their stem.
    min_word_texts: int = 10
    # Beyond these limits, words and stems map to the unknown token and bigram counts go to backoff.
    max_words: int = 2**18
    max_bigrams: int = 2**19
    # An n-gram is specific to the toxic class if both its toxic to non-toxic rate ratio and its
    # G-test statistic reach these thresholds (15.1 corresponds to p = 0.0001).
    min_rate_ratio: float = 4.0
    min_evidence: float = 15.1


@dataclass(frozen=True)
class KneserNeyPair:
    """The two fitted models. Word IDs index ``vocabulary``; the unknown token has the last ID."""

    vocabulary: pa.Array
    # Sorted keys ``prev_id * n_words + word_id``, ending in a sentinel larger than any real key.
    bigrams: np.ndarray
    # Per class: each bigram's discounted probability, each context word's backoff weight, and
    # each word's continuation probability.
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    def probabilities(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        keys = prev_ids * (len(self.vocabulary) + 1) + word_ids
        indices = np.searchsorted(self.bigrams, keys)
        bigram_probs = self.discounted[:, indices] * (self.bigrams[indices] == keys)
        return bigram_probs + self.backoff[:, prev_ids] * self.continuation[:, word_ids]

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-token log-likelihood ratio of toxic to non-toxic."""
        tokens = _tokenize(texts)
        word_ids = _encode_tokens(tokens, self.vocabulary)
        probs = self.probabilities(lag_token_values(word_ids), word_ids)
        return tokens.sums(np.log(probs[TOXIC] / probs[ORDINARY])) / tokens.lengths


def fit_kneser_ney(
    train_df: DataFrame, settings: KneserNeySettings = KneserNeySettings()
) -> KneserNeyPair:
    """Fit both models on the ``text`` and ``toxic`` columns, which must be non-null."""
    train_df = train_df.select("text", "toxic")
    word_counts_df = _pool_rare_words(_count_words(train_df), settings.min_word_texts)
    words = get_most_frequent(
        materialize_to_parquet(word_counts_df), "word", settings.max_words
    )
    vocabulary = words["word"].combine_chunks()
    n_words = len(vocabulary) + 1

    bigrams_df = materialize_to_parquet(_count_bigrams(train_df, vocabulary))
    bigrams = get_most_frequent(
        bigrams_df.filter(F.col("texts") > 1), "bigram", settings.max_bigrams
    )
    bigrams = bigrams.sort_by("bigram")
    keys = bigrams["bigram"].to_numpy()
    prev_ids, word_ids = np.divmod(keys, n_words)
    unigram_counts, context_counts = _compute_word_totals(bigrams_df, n_words)

    toxic_share = _compute_class_shares(_split_counts_by_class(words, "texts"))[
        TOXIC, 0
    ]
    is_toxic_word = np.append(_is_class_specific(words, toxic_share, settings), False)
    is_toxic_bigram = (
        _is_class_specific(bigrams, toxic_share, settings) | is_toxic_word[word_ids]
    )
    raw_counts = _split_counts_by_class(bigrams, "count")
    counts = _scale_or_pool_counts(
        raw_counts, is_toxic_bigram, _compute_class_shares(unigram_counts)
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(prev_ids, row, n_words) for row in values])

    totals = unigram_counts.sum(axis=0) + sum_by_context(
        counts - raw_counts.sum(axis=0)
    )
    discounted = np.maximum(counts - settings.discount, 0) / np.maximum(
        totals[:, prev_ids], 1
    )
    return KneserNeyPair(
        vocabulary,
        np.append(keys, n_words**2),
        np.pad(discounted, ((0, 0), (0, 1))),
        1 - sum_by_context(discounted),
        _compute_continuation_probs(context_counts, is_toxic_word, settings.discount),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, treating non-alphanumeric characters as spaces."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _encode_tokens(tokens: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each token to its vocabulary ID, falling back to its stem, then to the unknown token."""
    prefixes = pc.utf8_slice_codeunits(tokens.distinct, 0, _STEM_CHARS)
    stems = replace(
        tokens, distinct=pc.binary_join_element_wise(prefixes, _STEM_MARK, "")
    )
    word_ids = tokens.ranks_in(vocabulary)
    return np.where(word_ids < len(vocabulary), word_ids, stems.ranks_in(vocabulary))[
        tokens.codes
    ]


def _count_tokens(
    codes: np.ndarray, tokens: TokenizedTexts, is_toxic: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each token code's term and document frequency, overall and in toxic texts."""
    n_codes = int(codes.max()) + 1
    text_ids = np.repeat(np.arange(len(is_toxic)), tokens.lengths)
    pair_keys = np.sort(text_ids * n_codes + codes)
    deduped_text_ids, deduped_codes = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_codes
    )
    subsets = (
        codes,
        codes[is_toxic[text_ids]],
        deduped_codes,
        deduped_codes[is_toxic[deduped_text_ids]],
    )
    return {
        name: np.bincount(values, minlength=n_codes)
        for name, values in zip(_COUNT_COLUMNS, subsets, strict=True)
    }


def _sum_counts(counts_df: DataFrame, key: str) -> DataFrame:
    return counts_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _count_words(train_df: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            is_toxic = batch["toxic"].to_numpy() == TOXIC
            yield pa.record_batch(
                {
                    "word": tokens.distinct,
                    **_count_tokens(tokens.codes, tokens, is_toxic),
                }
            )

    return _sum_counts(
        map_batches(train_df, count_partition, f"word string, {_COUNT_SCHEMA}"), "word"
    )


def _pool_rare_words(counts_df: DataFrame, min_doc_freq: int) -> DataFrame:
    keep_word = (F.col("texts") >= min_doc_freq) & (
        F.octet_length("word") <= _MAX_WORD_BYTES
    )
    stem = F.concat(F.substring("word", 1, _STEM_CHARS), F.lit(_STEM_MARK))
    word_or_stem = F.when(keep_word, F.col("word")).otherwise(stem)
    return _sum_counts(counts_df.withColumn("word", word_or_stem), "word")


def _count_bigrams(train_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    broadcast_vocab = train_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            is_toxic = batch["toxic"].to_numpy() == TOXIC
            word_ids = _encode_tokens(tokens, broadcast_vocab.value)
            keys = (
                lag_token_values(word_ids) * (len(broadcast_vocab.value) + 1) + word_ids
            )
            bigrams, codes = np.unique(keys, return_inverse=True)
            yield pa.record_batch(
                {"bigram": bigrams, **_count_tokens(codes, tokens, is_toxic)}
            )

    return _sum_counts(
        map_batches(train_df, count_partition, f"bigram bigint, {_COUNT_SCHEMA}"),
        "bigram",
    )


def _compute_word_totals(
    bigrams_df: DataFrame, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's frequency and number of distinct preceding words, per class."""
    class_counts = F.col("count") - F.col("toxic_count"), F.col("toxic_count")
    totals = (
        bigrams_df.groupBy(F.col("bigram") % n_words)
        .agg(
            *map(F.sum, class_counts),
            *(F.count_if(count > 0) for count in class_counts),
        )
        .toArrow()
    )
    word_ids, *columns = (column.to_numpy() for column in totals.columns)
    dense = np.zeros((len(columns), n_words))
    dense[:, word_ids] = columns
    return dense[:2], dense[2:]


def _split_counts_by_class(counts: pa.Table, col_name: str) -> np.ndarray:
    total_counts = counts[col_name].to_numpy()
    toxic_counts = counts[f"toxic_{col_name}"].to_numpy()
    return np.stack([total_counts - toxic_counts, toxic_counts]).astype(float)


def _compute_class_shares(counts: np.ndarray) -> np.ndarray:
    """Return class proportions as a column vector. Add-one smoothing keeps them nonzero."""
    return (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)


def _is_class_specific(
    counts: pa.Table, toxic_share: float, settings: KneserNeySettings
) -> np.ndarray:
    """Flag toxic n-grams by document frequency, so one repetitive text cannot skew the test."""
    observed = _split_counts_by_class(counts, "texts")
    expected = observed.sum(axis=0) * np.array([[1 - toxic_share], [toxic_share]])
    rates = observed / expected
    g_statistic = 2 * (observed * np.log(np.where(observed > 0, rates, 1))).sum(axis=0)
    meets_rate_ratio = rates[TOXIC] >= settings.min_rate_ratio * rates[ORDINARY]
    return meets_rate_ratio & (g_statistic >= settings.min_evidence)


def _scale_or_pool_counts(
    counts: np.ndarray, is_specific: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Scale class-specific counts to the combined size of both classes, and pool the rest."""
    return np.where(is_specific, counts / shares, counts.sum(axis=0))


def _compute_continuation_probs(
    context_counts: np.ndarray, is_specific: np.ndarray, discount: float
) -> np.ndarray:
    """Return discounted per-class continuation probabilities, interpolated with the pooled ones."""
    pooled = context_counts.sum(axis=0) + 1
    counts = _scale_or_pool_counts(
        context_counts, is_specific, _compute_class_shares(context_counts)
    )
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    discounted = np.maximum(counts - discount, 0) / totals
    return (
        discounted + (1 - discounted.sum(axis=1, keepdims=True)) * pooled / pooled.sum()
    )
