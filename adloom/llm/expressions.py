"""Column expressions for text processing that run entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All non-alphanumeric ASCII characters. Regexes list them individually because Java compiles
# that to a table lookup, whereas ranges become a chain of calls.
_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_ESCAPED_SEPARATORS = "".join(f"\\x{ord(c):02x}" for c in _SEPARATORS)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so the optimizer does not re-evaluate it for a later filter."""
    return F.explode(F.array(value))


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text produces one empty line."""
    return F.split(text, "\n")


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def tokenize_ascii_lower(text: Column) -> Column:
    """Split text on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def tokenize_unicode_lower(text: Column) -> Column:
    """Tokenize like ``tokenize_ascii_lower``, but with full Unicode lowercasing."""
    return F.array_remove(F.split(F.lower(text), f"[{_ESCAPED_SEPARATORS}]+"), "")


def has_word_token(text: Column) -> Column:
    """Check whether ``tokenize_ascii_lower`` and ``tokenize_unicode_lower`` would find a token."""
    return text.rlike(f"[^{_ESCAPED_SEPARATORS}]")


def shingle_hash(words: Column, start: Column, size: int) -> Column:
    """Return a 64-bit hash of up to ``size`` words from the zero-based index ``start``."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(size)))


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash each shingle of ``size`` words, in order. Shorter input produces a single shingle."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.transform(starts, lambda start: shingle_hash(words, start, size))


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
