"""Tests for toxicity scoring on a synthetic corpus and on held-out labelled documents."""

import random

import numpy as np
import pytest

from adloom.llm import jobs
from adloom.llm.kneser_ney import ORDINARY, TOXIC, KneserNeySettings
from adloom.llm.toxicity import fit_platt_scaling, fit_toxicity_model
from adloom.session import create_literal_df
from tests.llm.texts import documents, read_table_rows, words

# Placeholder toxic terms: a unigram, and a bigram whose words are harmless on their own.
TOXIC_TERMS = ("Blorp!", "soggy turnip")


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def text(rng, toxic_term=None):
    sampled_words = rng.choices(words(random.Random(0), 300), k=60)
    for term in (toxic_term, toxic_term) if toxic_term else ():
        sampled_words.insert(rng.randrange(60), term)
    return " ".join(["turnip", *sampled_words, "soggy"])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    terms = [*TOXIC_TERMS * 40, *[None] * 300]
    docs = documents(spark, [(n, text(rng, term)) for n, term in enumerate(terms)])
    labels_df = labels(
        spark, [(n, int(term is not None)) for n, term in enumerate(terms)]
    )
    return fit_toxicity_model(docs, labels_df, 250, KneserNeySettings(max_words=280))


def test_language_models_are_normalised_and_differ_only_on_toxic_terms(model):
    models = model.language_models
    vocabulary = models.vocabulary.to_pylist()
    word_ids = np.arange(len(vocabulary) + 1)
    probs = models.probabilities(
        np.repeat(word_ids, len(word_ids)), np.tile(word_ids, len(word_ids))
    )
    probs = probs.reshape(2, len(word_ids), len(word_ids))
    assert probs.min() > 0 and probs.sum(axis=2) == pytest.approx(1)
    log_ratios = np.log(probs[TOXIC] / probs[ORDINARY])
    assert np.median(log_ratios[:, vocabulary.index("blorp")]) > 3
    assert log_ratios[vocabulary.index("soggy"), vocabulary.index("turnip")] > 3
    assert np.median(np.abs(log_ratios)) < 0.05


def test_flags_toxic_words_and_phrases_in_unseen_texts(spark, model):
    rng = random.Random(17)
    terms = [*TOXIC_TERMS * 10, *[None] * 40]
    rows = [
        *((n, text(rng, term)) for n, term in enumerate(terms)),
        (None, None),
        (-1, ""),
    ]
    flagged = model.score(documents(spark, rows)).filter("score >= 0.3").collect()
    assert {row.doc_id for row in flagged} == set(range(20))


def test_platt_scaling_adjusts_for_class_prior():
    ratios = np.array([0.0, 0.0, 0.0, 1.0, 1.0, 1.0])
    toxic = np.arange(6) >= 3
    slope, intercept = fit_platt_scaling(ratios, toxic, 0.5)
    assert (intercept, slope + intercept) == pytest.approx(
        (np.log(1 / 4), np.log(4)), abs=1e-3
    )
    assert fit_platt_scaling(ratios, toxic, 0.1) == pytest.approx(
        (slope, intercept - np.log(9))
    )
    assert (
        fit_platt_scaling(ratios, ~toxic, 0.5)
        == fit_platt_scaling(ratios[:3], toxic[:3], 0.5)
        == (0, 0)
    )


def test_flags_nothing_without_valid_labels(spark):
    docs = documents(spark, [(1, "Blorp!"), (2, None)])
    invalid_labels = labels(spark, [(1, None), (None, 1), (9, 1)])
    scores = [
        row.score
        for row in fit_toxicity_model(docs, invalid_labels).score(docs).collect()
    ]
    assert scores == pytest.approx([0.1, 0.1])


def test_precision_and_recall_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, medium_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 4 * outcomes.count(
        (0, 1)
    ) and true_positives >= outcomes.count((1, 0))
