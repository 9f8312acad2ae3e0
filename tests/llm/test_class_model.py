"""Test the class-based language model against a Python reference and on held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from adloom.llm import jobs
from adloom.llm.class_model import ClassModelSettings, fit_class_model
from adloom.llm.exchange import find_best_class, log_likelihood
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    split_on_whitespace,
    read_table_rows,
)

WORD_CLASSES = ("the a this every", "dog cat bird fish mouse", "runs sleeps eats sings")


def tokens(text):
    return [*split_on_whitespace(ascii_lower(text)), "</S>"]


def test_find_best_class_maximizes_likelihood():
    rng = np.random.default_rng(14)
    sparse_counts = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.5)
    bigrams = (
        sparse_counts + sparse_counts.T + 20 * np.roll(np.eye(12), 1, axis=1)
    ).astype(float)
    classes = rng.integers(0, 4, 12)

    def count_class_bigrams(assignment):
        return np.eye(5)[assignment].T @ bigrams @ np.eye(5)[assignment]

    for symbol in range(12):
        other_one_hot = np.eye(5)[classes] * (np.arange(12) != symbol)[:, None]
        symbol_counts = (
            bigrams[symbol] @ other_one_hot,
            bigrams[:, symbol] @ other_one_hot,
            bigrams[symbol, symbol],
        )
        best_class = find_best_class(
            count_class_bigrams(classes), classes[symbol], *symbol_counts
        )
        candidates = [
            np.where(np.arange(12) == symbol, class_id, classes)
            for class_id in range(5)
        ]
        likelihoods = [
            log_likelihood(count_class_bigrams(candidate)) for candidate in candidates
        ]
        assert likelihoods[best_class] == pytest.approx(max(likelihoods))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(15)
    grammatical_texts = [
        " ".join(rng.choice(group.split()) for group in WORD_CLASSES * 4)
        for _ in range(100)
    ]
    return [*enumerate(grammatical_texts), *make_edge_case_rows()[:14]]


@pytest.fixture(scope="module")
def model(spark, training):
    # Keep the broadcast vocabulary small so that every rare word goes through the join.
    settings = ClassModelSettings(
        6, clustered_words=20, min_cluster_count=10, broadcast_words=20
    )
    return fit_class_model(documents(spark, training).repartition(3), settings)


def test_parts_of_speech_have_disjoint_classes(model):
    class_by_word = dict(
        zip(model.lexicon.value.words.to_pylist(), model.classes, strict=False)
    )
    class_sets = [
        {class_by_word[word] for word in group.split()} for group in WORD_CLASSES
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_scores_match_formula_and_probabilities_sum_to_one(spark, model, training):
    lexicon = model.lexicon.value
    clustered_words = lexicon.words.to_pylist()[: lexicon.n_clustered]

    def get_class(word):
        suffix_bucket = len(clustered_words) + zlib.crc32(word[-2:].encode()) % 1024
        return model.classes[
            clustered_words.index(word) if word in clustered_words else suffix_bucket
        ]

    def iter_transitions(text):
        words = tokens(text)
        return zip(
            map(get_class, ["</S>", *words]), map(get_class, words), words, strict=False
        )

    word_counts = Counter(word for _, text in training for word in tokens(text))
    bigram_counts = Counter(
        transition[:2] for _, text in training for transition in iter_transitions(text)
    )
    assert {
        bigram: model.class_bigrams[bigram] for bigram in bigram_counts
    } == bigram_counts
    log_factors = model.log_class_factors()
    seen_mass = sum(
        10 ** log_factors[:, get_class(word)] * (n + 0.1)
        for word, n in word_counts.items()
    )
    unseen_mass = 0.1 * (
        10 ** log_factors[:, model.classes[len(clustered_words) :]]
    ).sum(axis=1)
    assert seen_mass + unseen_mass == pytest.approx(1)

    def compute_expected(text):
        words = tokens(text)
        log_counts = sum(math.log10(word_counts[word] + 0.1) for word in words)
        unigram_score = log_counts - len(words) * math.log10(
            word_counts.total() + 0.1 * (len(word_counts) + 1)
        )
        score = float(
            log_counts
            + sum(log_factors[transition[:2]] for transition in iter_transitions(text))
        )
        n_known = sum(word in word_counts for word in words)
        return len(words), n_known, unigram_score, score, 10 ** (-score / len(words))

    rows = [*make_edge_case_rows(), (300, "The dog runs"), (301, "runs dog the")]
    assert_rows_equal(
        model.score(documents(spark, rows)),
        [(doc_id, *compute_expected(text)) for doc_id, text in rows],
    )
    assert (
        compute_expected("The dog runs")[-1] < compute_expected("runs dog the")[-1] / 10
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored_rows = jobs.class_model_scores(spark, medium_dir).collect()
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    word_counts = Counter(
        word for doc_id in texts.keys() - held_out_ids for word in tokens(texts[doc_id])
    )
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {word_counts.total()}
    assert all(
        row.n_known == sum(word in word_counts for word in tokens(texts[row.doc_id]))
        for row in scored_rows
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens
        for row in scored_rows
        if row.held_out
    ]
    assert np.quantile(gains, 0.1) > 0 and np.mean(gains) > 0.1
