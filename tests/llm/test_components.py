"""Test connected components against a union-find reference."""

import random
from itertools import pairwise

from adloom.llm.components import connected_components
from adloom.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.graphs import reference_connected_components


def test_incremental_components_match_reference_for_chains_stars_and_loops(spark):
    rng = random.Random(4)
    ordered_nodes = range(20)
    shuffled_nodes = rng.sample(range(100, 130), 30)
    edges = [
        *pairwise(ordered_nodes),
        *pairwise(shuffled_nodes),
        *((299, n) for n in range(200, 250)),
    ]
    new_edges = [(400, 400), (19, 249), (249, 19), (500, 501)]

    def create_edges_df(pairs):
        return create_literal_df(spark, pairs, "one bigint, other bigint")

    def compute_expected(pairs):
        return [
            (node, root)
            for node, root in reference_connected_components(pairs).items()
            if node != root
        ]

    components_df = connected_components(create_edges_df(edges))
    assert_rows_equal(components_df, compute_expected(edges))
    assert_rows_equal(
        connected_components(create_edges_df(new_edges), components_df),
        compute_expected(edges + new_edges),
    )
    assert_rows_equal(connected_components(create_edges_df([])), [])
