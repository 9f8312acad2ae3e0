"""Hash-based deduplication of long passages across a corpus.

Texts are split into units: paragraphs, lines or sentences. Units are normalised and grouped by
digest across the corpus, and the first occurrence of each is kept. Runs of later occurrences are
removed and reported by their offsets in the original text.

The aggregation shuffles only digests and offsets. Map-side aggregation reduces hot keys, such as a
unit found in a third of the corpus. Only first-occurrence spans are joined back to the documents,
so frequent units cannot skew the join.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import Literal

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import KEY_TYPE, doc_id_from_key, select_keyed_texts
from adloom.llm.tasks import map_rows

Unit = Literal["paragraph", "line", "sentence"]
Span = tuple[int, int]

# Delimiter for each unit type, including trailing whitespace.
_UNIT_END_PATTERNS = {
    "paragraph": re.compile(r"\n[^\S\n]*+\n\s*"),
    "line": re.compile(r"\n\s*"),
    "sentence": re.compile(r"[\n。！？.!?](?:(?<![.!?])|(?=\s))\s*"),
}
_WORD_PATTERN = re.compile(r"\w+")
_WHITESPACE_TOKEN_PATTERN = re.compile(r"\s*+\S++\s*+")

# Longer sentences are split at content-defined boundaries that depend only on nearby words.
MAX_SENTENCE_WORDS = 15

# A span is encoded as one integer: start * _SPAN_BASE + length.
_SPAN_BASE = 2**32

_RESULT_SCHEMA = (
    "doc_id bigint, text string, removed_spans array<struct<start: bigint, end: bigint>>,"
    " removed_chars bigint"
)


def dedup_passages(
    docs: DataFrame, unit: Unit = "sentence", min_words: int = 20
) -> DataFrame:
    """Remove runs of duplicate units totalling at least ``min_words`` words from each document.

    A unit is a duplicate if it occurs in a document with a lower ``doc_id`` or earlier in the same
    document. Case, punctuation and spacing are ignored, and ``min_words=1`` removes every
    duplicate unit.

    Sentence units subdivide lines, so they also detect passages that start mid-line. Wherever a
    verbatim copy begins and ends, at most ``MAX_SENTENCE_WORDS`` words at either end fall in
    non-matching units. The defaults therefore detect every duplicate of 50 words or more.

    Returns ``doc_id``, the remaining ``text``, ``removed_spans`` as code-point offsets into the
    original (``end`` exclusive), and their total length as ``removed_chars``. Duplicate rows
    produce a single result. A null or empty text is returned empty, with nothing removed.
    """
    if unit not in _UNIT_END_PATTERNS:
        raise ValueError(f"unit must be one of {', '.join(_UNIT_END_PATTERNS)}")

    def hash_units(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            spans = list(iter_unit_spans(text, unit))
            digests = [_hash_unit(text[start:end]) for start, end in spans]
            yield key, digests, [
                start * _SPAN_BASE + end - start for start, end in spans
            ]

    def remove_duplicate_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, first_occurrences in rows:
            spans = list(
                _find_duplicate_spans(text, first_occurrences or (), min_words)
            )
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            clean_text = "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
            yield doc_id, clean_text, spans, len(text) - len(clean_text)

    texts = select_keyed_texts(docs)
    first_occurrences_by_doc = (
        map_rows(
            texts,
            hash_units,
            f"key {KEY_TYPE}, digest array<binary>, span array<bigint>",
        )
        .select("key", F.inline(F.arrays_zip("digest", "span")))
        .groupBy("digest")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.span").alias("owned"))
    )
    documents = texts.dropDuplicates(["key"]).join(
        first_occurrences_by_doc, "key", "left"
    )
    doc_id = doc_id_from_key(F.col("key")).alias("doc_id")
    return map_rows(
        documents.select(doc_id, "text", "owned"),
        remove_duplicate_spans,
        _RESULT_SCHEMA,
    )


def iter_unit_spans(text: str, unit: Unit) -> Iterator[Span]:
    """Return the ``(start, end)`` span of each unit. The spans cover the text without gaps."""
    boundaries = [0]
    for end in [
        *(match.end() for match in _UNIT_END_PATTERNS[unit].finditer(text)),
        len(text),
    ]:
        if (start := boundaries[-1]) < end:
            if unit == "sentence":
                boundaries += [
                    start + offset for offset in _find_split_offsets(text[start:end])
                ]
            boundaries.append(end)
    return pairwise(boundaries)


def _find_split_offsets(sentence: str) -> list[int]:
    """Return offsets that split a sentence into parts of at most ``MAX_SENTENCE_WORDS`` words."""
    words = sentence.casefold().split()
    if len(words) <= MAX_SENTENCE_WORDS:
        return []
    word_ends = list(accumulate(map(len, _WHITESPACE_TOKEN_PATTERN.findall(sentence))))
    checksums = list(map(zlib.crc32, map(str.encode, words[:-1])))
    return [
        word_ends[index] for index in _iter_window_minima(checksums, MAX_SENTENCE_WORDS)
    ]


def _iter_window_minima(values: list[int], window_size: int) -> Iterator[int]:
    """Yield each index that holds the leftmost minimum of a sliding window of ``window_size``.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003): two sequences select the same
    positions within a shared run, from its first full window to its last.
    """
    min_index = -1
    for start, incoming_value in enumerate(values[window_size - 1 :]):
        if min_index < start or incoming_value < values[min_index]:
            min_index = values.index(min(values[start : start + window_size]), start)
            yield min_index


def _hash_unit(unit_text: str) -> bytes:
    return xxhash.xxh3_128_digest(
        " ".join(_WORD_PATTERN.findall(unit_text.casefold())).encode()
    )


def _find_duplicate_spans(
    text: str, first_occurrences: Iterable[int], min_words: int
) -> Iterator[Span]:
    """Yield the gaps of at least ``min_words`` words between the text's first-occurrence spans."""
    spans = [
        (0, 0),
        *(divmod(span, _SPAN_BASE) for span in sorted(first_occurrences)),
        (len(text), 0),
    ]
    for (prev_start, prev_length), (end, _) in pairwise(spans):
        start = prev_start + prev_length
        if start < end and len(_WORD_PATTERN.findall(text, start, end)) >= min_words:
            # Keep the trailing newline of a span that starts mid-line, to avoid joining two lines.
            trimmed_end = start + len(text[start:end].rstrip())
            joins_lines = (
                start and text[start - 1] != "\n" and "\n" in text[trimmed_end:end]
            )
            yield start, trimmed_end if joins_lines else end
