"""Test all jobs and pipeline stages on edge-case and empty tables, and check each stage's output."""

import math
import random
import runpy
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from adloom.llm import jobs
from adloom.llm.tokenizer import ID_TYPE
from adloom.sources.scratch import materialize_to_parquet
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_prose,
    sentence,
    reference_token_ids,
    write_corpus,
)

ROW_WISE_JOBS = (
    jobs.token_id_files,
    jobs.class_model_scores,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.line_quality_rules,
    jobs.page_main_text,
    jobs.near_duplicate_documents,
)
DEDUPLICATING_JOBS = (jobs.repeated_passages, jobs.fuzzy_line_dedup)
ALL_JOBS = (
    corpus_pipeline.run,
    *ROW_WISE_JOBS,
    *DEDUPLICATING_JOBS,
    jobs.sequence_packing,
)


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Run the jobs concurrently, because a single small job leaves most cores idle."""

    def run_job(job, data_dir):
        return job(spark, data_dir).collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (job, data_dir): pool.submit(run_job, job, data_dir)
            for job in ALL_JOBS
            for data_dir in (odd_corpus, empty_corpus)
        }


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_produces_empty_output(results, empty_corpus, job):
    assert results[job, empty_corpus].result() == []


@pytest.mark.parametrize("job", ROW_WISE_JOBS + DEDUPLICATING_JOBS)
def test_edge_case_rows_produce_complete_results(results, odd_corpus, job):
    actual_rows = results[job, odd_corpus].result()
    input_rows = (
        make_edge_case_rows() if job in ROW_WISE_JOBS else set(make_edge_case_rows())
    )
    assert sorted(repr(row[0]) for row in actual_rows) == sorted(
        repr(doc_id) for doc_id, _ in input_rows
    )
    for row in actual_rows:
        for name, value in row.asDict().items():
            assert value is not None or name in (
                "doc_id",
                "page_id",
                "url",
                "component_id",
            )
            assert not isinstance(value, float) or math.isfinite(value)


def test_pipeline_keeps_each_clean_edge_case_document_once(results, odd_corpus):
    chunks = results[corpus_pipeline.run, odd_corpus].result()
    expected_ids = [*range(15, 32), 100, 101, None, None, -5, 2**62, 20]
    assert sorted(repr(chunk.doc_id) for chunk in chunks if chunk.start == 0) == sorted(
        map(repr, expected_ids)
    )


def test_cli_help_lists_all_jobs(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["adloom.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("adloom.llm", run_name="__main__")
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in ALL_JOBS[1:])


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(18)
    first_text = generate_prose(rng, 6)
    second_text = generate_prose(rng)
    shared_line = sentence(rng)
    benchmark_item = sentence(rng)
    rows = [
        (1, f"{first_text}\n{shared_line}"),
        (2, f"Home | News | Sport\n{shared_line}\n{second_text}"),
        (3, "buy### now$$$ cheap%%% " + " | ".join(generate_prose(rng).split())),
        (4, first_text),
        (5, f"{first_text}\n{shared_line}".replace("\n", " ")),
        (6, f"{generate_prose(rng)} {benchmark_item}"),
    ]
    docs, data_dir, doc_ids_by_stage = (
        documents(spark, rows),
        write_corpus(tmp_path, [(0, benchmark_item)]),
        [],
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs, input_dtypes = (
            materialize_to_parquet(stage(spark, docs, data_dir)),
            docs.dtypes,
        )
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 2, 4, 5, 6], [1, 2, 5, 6], [1, 2, 6], [1, 2]]
    chunks = packing_stage(spark, docs, data_dir).collect()
    assert {
        chunk.doc_id: np.frombuffer(chunk.ids, ID_TYPE).tolist() for chunk in chunks
    } == {
        1: [*reference_token_ids(rows[0][1]), 1],
        2: [*reference_token_ids(second_text), 1],
    }
