"""Test the online packer's chunk placement and a lossless round trip through Spark."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from adloom.llm.packing import BestFitPacker, DocumentChunk, pack_documents
from adloom.llm.tokenizer import ID_TYPE
from tests.llm.texts import documents, make_edge_case_rows, reference_token_ids


def pieces(*lengths):
    return [
        DocumentChunk(doc_id, 0, size, memoryview(bytes(4 * size)))
        for doc_id, size in enumerate(lengths)
    ]


def sizes(windows):
    return [[chunk.length for chunk in window.pieces] for window in windows]


def test_uses_best_fit_window_and_emits_fullest_when_none_fits():
    pending_windows = []
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=1)
    assert sizes(packer.pack(pieces(6, 7, 2, 5, 4), pending_windows)) == [
        [7, 2],
        [6, 4],
    ]
    assert sizes(pending_windows) == [[5]]


def test_splits_document_only_to_avoid_excess_padding():
    no_split_packer = BestFitPacker(10, 1, max_padding=10)
    assert sizes(no_split_packer.merge(pieces(6, 7, 23))) == [[6], [10], [10], [7, 3]]
    assert sizes(BestFitPacker(10, 1, max_padding=3).merge(pieces(6, 7))) == [
        [6, 4],
        [3],
    ]


@pytest.mark.parametrize("open_windows", [1, 3, 50])
def test_open_windows_and_padding_are_bounded(open_windows):
    rng = random.Random(open_windows)
    pending_windows = []
    lengths = [rng.choice((1, 33, 64, 128, rng.randint(1, 150))) for _ in range(500)]
    packer = BestFitPacker(64, open_windows, max_padding=2)
    closed_windows = list(packer.pack(pieces(*lengths), pending_windows))
    assert len(pending_windows) <= open_windows
    closed_windows += packer.merge(
        chunk for window in pending_windows for chunk in window.pieces
    )
    token_counts = sorted(map(sum, sizes(closed_windows)))
    assert (
        sum(token_counts) == sum(lengths)
        and token_counts[1] >= 62
        and token_counts[-1] == 64
    )


def test_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="cannot pack"):
        BestFitPacker(open_windows=0)


def test_packs_each_token_exactly_once_without_gaps(spark):
    docs = documents(spark, make_edge_case_rows()).repartition(5)
    actual_tokens = Counter()
    sequences = defaultdict(list)
    for chunk in pack_documents(
        docs, BestFitPacker(256, 4, max_padding=3), end_id=1
    ).collect():
        token_ids = np.frombuffer(chunk.ids, ID_TYPE).tolist()
        assert len(token_ids) == chunk.length > 0
        actual_tokens.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(token_ids, chunk.start)
        )
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    encoded_docs = [
        (doc_id, [*reference_token_ids(text), 1])
        for doc_id, text in make_edge_case_rows()
    ]
    assert actual_tokens == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in encoded_docs
        for indexed_token in enumerate(token_ids)
    )
    token_counts = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        token_counts.append(sum(lengths))
    assert max(token_counts) <= 256 and sorted(token_counts)[1] >= 253
