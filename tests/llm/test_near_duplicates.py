"""Test near-duplicate detection against all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from adloom import session
from adloom.llm import jobs, jobs_sql
from adloom.llm.minhash import MinHashScheme
from adloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.graphs import reference_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edited,
    sentence,
    split_on_whitespace,
    words,
)
from tests.sessions import settings

SCHEME = MinHashScheme(shingle_words=4)


def shingle_set(text):
    tokens = split_on_whitespace(ascii_lower(text))
    return {
        tuple(tokens[pos : pos + 4]) for pos in range(max(len(tokens) - 3, 1)) if tokens
    }


def compute_signatures(*texts):
    return np.array([list(SCHEME.signature(SCHEME.shingles(text))) for text in texts])


def test_lsh_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    rng, match_rates = random.Random(8), []
    for _ in range(300):
        tokens = words(rng, 103)
        texts = " ".join(tokens), " ".join(tokens[:83]), " ".join(tokens[:33])
        signatures = compute_signatures(*texts)
        match_rates.append((signatures[0] == signatures[1]).mean())
        assert (
            (signatures[0] == signatures[1]).reshape(SCHEME.bands, -1).all(axis=1).any()
        )
        assert SCHEME.survivors(signatures, 0, np.array([2, 1])).tolist() == [1]
    all_shingles, at_threshold, below_threshold = map(
        SCHEME.shingles, (*texts[:2], " ".join(tokens[:82]))
    )
    assert SCHEME.is_link(all_shingles, at_threshold) and not SCHEME.is_link(
        all_shingles, below_threshold
    )
    # If signature positions are independent, the match count follows a binomial distribution.
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx(
        (0.16 / signatures.shape[1]) ** 0.5, rel=0.15
    )


def test_pruning_thresholds_match_posterior_probability():
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for n_compared, min_matches in SCHEME.checkpoints:
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < 1e-7
            <= compute_posterior(min_matches, n_compared)
        )


def test_rejects_threshold_without_valid_banding():
    with pytest.raises(ValueError, match="no banding"):
        MinHashScheme(threshold=0.05)


@pytest.mark.parametrize("block_documents", [256, 5], ids=["whole", "as if huge"])
def test_groups_match_all_pairs_reference(spark, monkeypatch, block_documents):
    rng, texts = random.Random(9), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        " Two\nwords ",
    ]
    for n_words, n_variants in ((40, 10), (80, 40), (150, 60)):
        variants = [sentence(rng, n_words)]
        for _ in range(n_variants):
            variants.append(
                edited(rng, rng.choice(variants), rng.choice((0, 1, 2, 3, 5)))
            )
        texts += variants
    rng.shuffle(texts)
    shingle_sets = [shingle_set(text) for text in texts]
    roots = reference_connected_components(
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    )
    expected = [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]
    broadcast_threshold = 2**23 if block_documents == 256 else -1
    monkeypatch.setattr(session, "MAX_BROADCAST_FILE_BYTES", broadcast_threshold)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        actual_df = find_near_duplicate_groups(
            documents(spark, enumerate(texts)), SCHEME, block_documents
        )
        assert_rows_equal(actual_df, expected)


def test_keeps_one_document_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(10)
    text_a, text_b, text_c = (sentence(rng, 200) for _ in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, None), (8, None)]
    duplicates = [
        (1, text_a),
        (None, text_a),
        (2, edited(rng, text_a, 1)),
        (None, edited(rng, text_b, 1)),
    ]
    docs = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_job_matches_reference_sql(spark, medium_dir):
    groups_df = jobs.near_duplicate_documents(spark, medium_dir)
    assert_matches_sql(groups_df, medium_dir, jobs_sql.NEAR_DUPLICATE_DOCUMENTS)
