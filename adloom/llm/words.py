"""Tokenize batches of text into flat Arrow arrays for word counting and model scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Appended to every text. It is upper case so that it cannot collide with a lower-cased word.
END_TOKEN = "</S>"


@dataclass(frozen=True)
class TokenizedTexts:
    """A flat, dictionary-encoded token sequence: each text's words, followed by ``END_TOKEN``.

    Token ``i`` is ``distinct[codes[i]]``, and text ``t`` spans the tokens from ``offsets[t]`` up to
    ``offsets[t + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lowercase_texts: pa.Array) -> TokenizedTexts:
        """Split lower-cased texts on ASCII whitespace."""
        end_token = pa.scalar(END_TOKEN, lowercase_texts.type)
        space = pa.scalar(" ", lowercase_texts.type)
        terminated_texts = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowercase_texts, end_token, space)
        )
        tokens = pc.ascii_split_whitespace(terminated_texts)
        encoded = tokens.values.dictionary_encode()
        distinct_tokens = encoded.dictionary.cast(pa.string())
        return cls(
            distinct_tokens, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each text, always at least one."""
        return np.diff(self.offsets).astype(np.int64)

    def ranks_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's vocabulary index, or ``len(vocabulary)`` if it is unknown."""
        ranks = pc.index_in(self.distinct, vocabulary).fill_null(len(vocabulary))
        return ranks.to_numpy().astype(np.int64)

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values within each text."""
        return np.add.reduceat(token_values, self.offsets[:-1])


def lag_token_values(token_values: np.ndarray) -> np.ndarray:
    """Return the previous token's value at each position. Every text follows an ``END_TOKEN``."""
    return np.roll(token_values, 1)


def get_most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Return up to ``limit`` rows by descending ``count``. Ties are kept or dropped together.

    The cutoff comes from a histogram, so no task has to hold its own top-k list.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    top_bins = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    exceeds_limit = np.cumsum(top_bins["rows"].to_numpy()) > limit
    cutoff = int(top_bins["count"].to_numpy()[exceeds_limit].max(initial=0))
    most_frequent = counts.filter(F.col("count") > cutoff).toArrow()
    return most_frequent.sort_by([("count", "descending"), (key, "ascending")])
