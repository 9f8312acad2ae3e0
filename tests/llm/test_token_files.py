"""Tests for token files, checked against whole-text encoding and direct NumPy reads."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings as examples, strategies

from adloom.llm import tokenizer
from adloom.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)
from adloom.llm.tokenizer import DEFAULT_VOCABULARY, ID_TYPE, encoder_for
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    reference_token_ids,
    vocabulary_file,
)
from tests.sessions import settings

EDGE_CASE_FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "\n",
    "'s",
    "́",
    "Σ",
    "9",
    ".",
    "<|",
]
EUROPEAN_TEXT = strategies.text(
    strategies.characters(max_codepoint=0x45F, categories=("L", "P"))
)
TEXT_FRAGMENTS = (
    strategies.sampled_from(EDGE_CASE_FRAGMENTS) | EUROPEAN_TEXT | strategies.text()
)


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 50)
    encoder = encoder_for(Path(vocabulary_file(vocabulary)).read_text())

    @examples(deadline=None, database=None)
    @given(strategies.lists(TEXT_FRAGMENTS).map("".join))
    def assert_matches_reference(text):
        actual = np.frombuffer(encoder.encode(text, end_id=7), ID_TYPE)
        assert actual.tolist() == [*reference_token_ids(text, vocabulary), 7]

    assert_matches_reference()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "new folder"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(documents(spark, make_edge_case_rows()), str(path), end_id=2)
    # Simulate a partial file left by a task attempt whose executor was lost.
    (path / "shard-000000-lost.bin").write_bytes(b"half written")
    return path


def test_rows_round_trip_in_order_with_contiguous_offsets(spark, folder):
    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]
    expected = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_shards_can_be_memory_mapped_with_numpy(spark, folder):
    shards = sorted(read_manifest(spark, str(folder)).collect())
    assert len(shards) > 3 and {shard.id_bytes for shard in shards} == {2}
    for shard in shards:
        token_ids = np.memmap(folder / f"{shard.name}.bin", "<u2", "r")
        offsets = np.memmap(folder / f"{shard.name}.idx", "<u8", "r")
        assert (len(offsets) - 1, offsets[-1]) == (shard.n_documents, len(token_ids))
        with ShardReader(str(folder), shard.name, shard.id_bytes) as reader:
            assert reader[-1].tolist() == token_ids[offsets[-2] :].tolist()
    assert shards[-1].document_base + shards[-1].n_documents == len(
        make_edge_case_rows()
    )


def test_token_ids_over_16_bits_use_wider_dtype(spark, tmp_path):
    write_token_files(documents(spark, [(1, "Wide")]), tmp_path.as_uri(), end_id=70_000)
    (row,) = read_token_files(spark, tmp_path.as_uri()).collect()
    assert np.frombuffer(row.ids, ID_TYPE).tolist() == [
        *reference_token_ids("Wide"),
        70_000,
    ]
