"""Encode text as token ids using a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import cycle
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Dtype of the token ids in a binary column. Decode with ``numpy.frombuffer(value, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

# Entry count and word length limits for each Python worker's token id cache (about 150 MB).
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_WORD_BYTES = 40

# A plain word is Latin or Cyrillic letters followed by punctuation. This covers most words.
_CODE_POINTS = (*range(0x180), *range(0x400, 0x460))
_LETTERS = "".join(char for char in map(chr, _CODE_POINTS) if char.lower().isalpha())
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_MARKS)}]*)")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition, by default the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Produces the same ids as tokenizing the full text, without adding special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each word is
    then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._tokenizer = tokenizer
        self._word_ids = (
            _WordIdCache(tokenizer) if _drops_whitespace(tokenizer) else None
        )

    def encode(self, text: str, end_id: int) -> bytes:
        """Return the text's token ids followed by ``end_id``, packed as ``ID_TYPE``."""
        if self._word_ids is None:
            ids = _encode(self._tokenizer, text)
        else:
            ids = b"".join(map(self._word_ids.__getitem__, text.encode().split()))
        return ids + end_id.to_bytes(ID_TYPE.itemsize, "little")


class _WordIdCache(dict[bytes, bytes]):
    """Lazy cache of token ids by word. Cleared when full, as frequent words are soon re-cached."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._encode_word = _build_word_encoder(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode_word(word.decode())
        if len(word) <= _REMEMBERED_WORD_BYTES:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a function that encodes a single word as packed token ids.

    Normalisation and pre-tokenization cost three times as much as merging tokens. If probes show
    that they only map individual characters and split letters from punctuation, plain words take
    a fast path that calls the tokenizer's model directly.
    """
    char_map = {
        ord(char): "".join(_pieces(tokenizer, char)) for char in _LETTERS + _MARKS
    }
    tokenize = tokenizer.model.tokenize
    encode_full = partial(_encode, tokenizer)

    def encode_fast(word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return encode_full(word)
        segments = [
            segment.translate(char_map) for segment in match.groups() if segment
        ]
        return _pack_ids(
            [token.id for segment in segments for token in tokenize(segment)]
        )

    probes = [
        (_LETTERS, _MARKS),
        (_LETTERS[::-1], _MARKS[::-1]),
        *zip(_LETTERS, cycle(_MARKS)),
    ]
    splits_as_expected = all(
        _pieces(tokenizer, "".join(segments))
        == [segment.translate(char_map) for segment in segments]
        for segments in probes
    )
    has_plain_added_token = any(
        map(_PLAIN_WORD.fullmatch, _get_added_tokens(tokenizer))
    )
    return (
        encode_fast if splits_as_expected and not has_plain_added_token else encode_full
    )


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on and discards every ASCII whitespace character."""
    tokens_with_whitespace = [
        token for token in _get_added_tokens(tokenizer) if token.split() != [token]
    ]
    if tokenizer.pre_tokenizer is None or tokens_with_whitespace:
        return False
    probe = " One two,\t3\n4\r\n. !\x0bé\x0c's  end "
    per_word_pieces = [
        piece for word in probe.split() for piece in _pieces(tokenizer, word)
    ]
    return _pieces(tokenizer, probe) == per_word_pieces


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize text into the pieces passed to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
