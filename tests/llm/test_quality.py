"""Tests for quality filtering: line rules, metrics against SQL, and results against labels."""

import random

import pytest
from pyspark.sql import functions as F

from adloom.llm import jobs, jobs_sql
from adloom.llm.quality import assess_quality, filter_by_quality, first_failed_line_rule
from adloom.session import create_literal_df
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_prose,
    read_table_rows,
)

# Synthetic lines mapped to the rule they fail, or None if they pass.
LINE_RULE_CASES = {
    "": None,
    " \t": None,
    "It rained.": None,
    'She asked, "Why?" and left': None,
    "Prices rose by 5% to $12 at Smith & Sons.": None,
    "これは日本語の文です。次の文": None,
    "What a goal!! Nobody saw it coming.": None,
    "A court read the privacy policy aloud. " + "It took a long time. " * 8: None,
    "Home | News | Sport | Contact.": "navigation",
    "Home > Shop > Shoes": "navigation",
    "Read more...": "navigation",
    "We use cookies on this site.": "boilerplate",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "buy### now$$$ cheap%%% pills.": "symbols",
    "wow!! great!! deal!!": "repeated_marks",
    "THIS IS THE BEST OFFER EVER.": "shouting",
    "shoes boots sandals cheap": "no_sentence",
}


def test_line_rules_flag_violations_and_accept_prose(spark):
    lines_df = create_literal_df(
        spark, [(line,) for line in LINE_RULE_CASES], "line string"
    )
    assert_rows_equal(
        lines_df.select("line", first_failed_line_rule(F.col("line")).alias("fault")),
        LINE_RULE_CASES.items(),
    )


def test_drops_failing_lines_and_documents_over_removal_threshold(spark):
    text = generate_prose(random.Random(2))
    menu = "Home | News | Sport"
    menus = "\n".join(f"Section {n} | Page {n} | More {n}" for n in range(40))
    rows = [
        (1, f"{menu}\n{text}\n\n{menu}"),
        (2, f"{text}\n{menus}"),
        (3, "Too short."),
        (4, None),
    ]
    docs = documents(spark, [*rows, (5, f"{text}\n{text}"), (None, text), (None, text)])
    assessed_df = assess_quality(docs).select(
        "doc_id", "base_failed", "kept", "n_lines_removed"
    )
    rejected = [
        (2, False, False, 40),
        *((doc_id, True, False, 0) for doc_id in (3, 4, 5)),
    ]
    assert_rows_equal(
        assessed_df, [(1, False, True, 2), *rejected, *[(None, False, True, 0)] * 2]
    )

    filtered_df = filter_by_quality(docs)
    expected = [(1, f"{text}\n"), (None, text), (None, text)]
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df,
        [
            (doc_id, cleaned, len(cleaned), *CONFLICTING_COLUMN_NAMES)
            for doc_id, cleaned in expected
        ],
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
def test_metrics_match_reference_sql(request, spark, tables):
    folder = request.getfixturevalue(tables)
    report = jobs.line_quality_rules(spark, folder)
    assert_matches_sql(
        report.select(report.columns[:7]), folder, jobs_sql.TEXT_MEASURES
    )
    assert "Exchange" not in get_physical_plan(
        report
    ) and "Python" not in get_physical_plan(report)


def test_line_rules_agree_with_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    assessed = (
        jobs.line_quality_rules(spark, medium_dir).filter("NOT base_failed").collect()
    )
    high_quality, low_quality = (
        [r.kept for r in assessed if labels.get(r.doc_id) == label] for label in (1, 0)
    )
    assert sum(high_quality) >= 0.99 * len(high_quality) and sum(
        low_quality
    ) <= 0.05 * len(low_quality)
