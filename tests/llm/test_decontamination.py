"""Test decontamination against brute-force n-gram matching."""

import random

import pytest

from adloom import session
from adloom.llm import jobs, jobs_sql
from adloom.llm.decontamination import drop_contaminated, find_contamination
from adloom.session import create_literal_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import documents
from tests.sessions import settings


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
def test_report_matches_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = jobs.benchmark_contamination(spark, data_dir)
    assert_matches_sql(report_df, data_dir, jobs_sql.BENCHMARK_CONTAMINATION)


def test_matches_brute_force_with_small_vocabulary_and_broadcast_disabled(
    spark, monkeypatch
):
    rng = random.Random(3)
    tokenized_docs = [rng.choices("abc", k=rng.randint(0, 30)) for _ in range(60)]
    items = [rng.choices("abcd", k=rng.choice((0, 2, 4, 6, 7, 12))) for _ in range(40)]

    def compute_expected(tokens):
        matches = {
            (str(item_id), start, len(ngram))
            for item_id, item in enumerate(items)
            for ngram in [item[pos : pos + 6] for pos in range(max(len(item) - 5, 1))]
            for start in range(len(tokens))
            if ngram and tokens[start : start + len(ngram)] == ngram
        }
        spans = [
            {"start": start, "length": length}
            for start, length in sorted({match[1:] for match in matches})
        ]
        matched_positions = {
            pos for _, start, length in matches for pos in range(start, start + length)
        }
        return (
            len(tokens),
            len(matched_positions),
            spans,
            sorted({item_id for item_id, *_ in matches}),
        )

    monkeypatch.setattr(session, "MAX_BROADCAST_FILE_BYTES", -1)
    docs = documents(spark, enumerate(map(" ".join, tokenized_docs)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = find_contamination(
            docs, benchmark(spark, enumerate(map("-".join, items))), 6
        )
        assert_rows_equal(
            actual_df,
            [
                (doc_id, *compute_expected(tokens))
                for doc_id, tokens in enumerate(tokenized_docs)
            ],
        )


def test_drops_only_documents_with_full_ngram_match(spark):
    item = "Which of these ten words is the very last one?"
    full_match = f"Quiz:\n{item.upper().replace(' ', ', ')}"
    partial_match = item.replace("one", "two")
    docs = documents(
        spark,
        [(1, full_match), (1, partial_match), (None, full_match), (2, None), (2, None)],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(None, item), (5, None)]))
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, partial_match), (2, None), (2, None)]
    )
