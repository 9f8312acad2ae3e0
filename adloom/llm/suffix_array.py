"""Suffix array search for substrings shared by multiple token streams."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sorted suffix positions, with ties broken by position, and a mask marking the start
    of each interval. Suffixes within an interval share a prefix of at least ``depth`` tokens.
    """
    keys = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        if step:
            shifted_keys = np.zeros_like(keys)
            shifted_keys[:-step] = keys[step:]
            keys = keys * (keys.max(initial=0) + 1) + shifted_keys
            prefix_length += step
        is_last_pass = prefix_length >= depth
        suffix_array = np.argsort(keys, kind="stable" if is_last_pass else None)
        is_interval_start = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_last_pass:
            return suffix_array, is_interval_start
        keys[suffix_array] = np.cumsum(is_interval_start)


def compute_repeat_support(
    tokens: np.ndarray, stream_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each token, the maximum number of streams sharing a substring that covers it.

    Only substrings of at least ``min_length`` tokens count, and none crosses a stream boundary.
    ``tokens`` holds the concatenated streams, and ``stream_ids`` holds each token's stream id in
    ascending order. Tokens outside any shared substring have a support of 1.
    """
    if not len(tokens):
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(np.diff(stream_ids)) + 1, len(tokens))
    separator_positions = ends + np.arange(len(ends))
    text = np.insert(
        tokens.astype(np.int64), ends, tokens.max() + 1 + np.arange(len(ends))
    )
    text_stream_ids = np.insert(stream_ids, ends, stream_ids[ends - 1])

    suffix_array, is_interval_start = build_suffix_array(text, min_length)
    interval_ids = np.cumsum(is_interval_start) - 1
    is_new_stream = is_interval_start | (
        np.diff(text_stream_ids[suffix_array], prepend=-1) != 0
    )
    prefix_support = np.empty(len(text), np.int64)
    prefix_support[suffix_array] = np.bincount(interval_ids[is_new_stream])[
        interval_ids
    ]

    support = prefix_support.copy()
    for offset in range(1, min_length):
        np.maximum(support[offset:], prefix_support[:-offset], out=support[offset:])
    return np.delete(support, separator_positions)
