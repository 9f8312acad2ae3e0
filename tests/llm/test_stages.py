"""Tests for each pipeline stage in isolation, on edge-case rows with no upstream cleaning."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_prose,
    sentence,
    reference_token_ids,
    write_corpus,
)

_rng = random.Random(22)
REPEATED = (1, generate_prose(_rng))
LONG = (2, generate_prose(_rng, lines=500))
NAMELESS = (None, generate_prose(_rng))
SAME_ID = [(3, generate_prose(_rng)), (3, generate_prose(_rng))]
LEAKED = (4, sentence(_rng, 30))
COPY = (None, REPEATED[1])
NULL = (5, None)
EMPTY = (6, "")
CLEAN_ROWS = [REPEATED, LONG, NAMELESS, *SAME_ID]
ROWS = [*CLEAN_ROWS, REPEATED, COPY, LEAKED, NULL, EMPTY]

EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [*CLEAN_ROWS, REPEATED, COPY, LEAKED],
    "line_dedup": [*CLEAN_ROWS, LEAKED, (5, ""), EMPTY],
    "near_dedup": [*CLEAN_ROWS, LEAKED, NULL, EMPTY],
    "decontamination": [*CLEAN_ROWS, REPEATED, COPY, NULL, EMPTY],
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the stages concurrently, because a single small job leaves most cores idle."""
    folder = write_corpus(tmp_path_factory.mktemp("benchmark"), [LEAKED, NULL, EMPTY])

    def run_stage(name, rows):
        return STAGES[name](spark, documents(spark, rows), folder).collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, scenario): pool.submit(run_stage, name, rows)
            for scenario, rows in (("odd", ROWS), ("empty", []))
            for name in STAGES
        }


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_filter_stage_returns_expected_rows_and_preserves_columns(results, name):
    expected = [
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in EXPECTED_ROWS_BY_STAGE[name]
    ]
    assert Counter(map(tuple, results[name, "odd"].result())) == Counter(expected)


def test_packing_includes_all_tokens_of_every_row(results):
    segments = results["packing", "odd"].result()
    token_counts = [
        (doc_id, len(reference_token_ids(text)) + 1) for doc_id, text in ROWS
    ]
    assert Counter(
        (s.doc_id, s.doc_tokens) for s in segments if s.start == 0
    ) == Counter(token_counts)
    assert sum(segment.length for segment in segments) == sum(
        count for _, count in token_counts
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []
