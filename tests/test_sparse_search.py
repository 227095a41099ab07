"""Tests that sparse vector search is exact and shuffles vectors rather than candidate pairs."""

import random

import numpy as np

from starword.models.meanings import related_words
from starword.operators.sparse_search import top_k_dot_products
from tests.support import assert_same_rows, create_df
from tests.traffic import measure_io


def test_frequent_contexts_do_not_cause_pairwise_shuffle(spark):
    # Synthetic reviews: each of 1,200 words co-occurs with 6 of 12 context words.
    rng, num_words = random.Random(1), 1200
    texts = [
        f"word{word} near{n}"
        for word in range(num_words)
        for n in rng.sample(range(12), 6)
    ] * 4
    reviews = create_df(
        spark, [(str(n), t, None, None, None) for n, t in enumerate(texts)], "reviews"
    )
    stopwords = create_df(spark, [], "stopwords")
    io_metrics = measure_io(spark, lambda: related_words(reviews, stopwords).collect())
    assert io_metrics.rows < num_words**2 / 10


def test_top_k_matches_brute_force_with_frequent_and_rare_dimensions(spark):
    rng = np.random.default_rng(1)
    nonzero_mask = rng.random((900, 405)) < np.repeat([0.3, 0.01], [5, 400])
    matrix = rng.integers(1, 5, nonzero_mask.shape) / 8 * nonzero_mask
    rows = [
        (
            vector_id,
            vector_id % 3 == 0,
            np.flatnonzero(row).tolist(),
            row[row > 0].tolist(),
        )
        for vector_id, row in enumerate(matrix)
    ]
    schema = "number long, asks boolean, dimensions array<int>, values array<double>"
    products = matrix @ matrix.T
    np.fill_diagonal(products, 0)
    expected = [
        (query_id, neighbor_id, float(products[query_id, neighbor_id]), rank)
        for query_id in range(0, 900, 3)
        for rank, neighbor_id in enumerate(
            np.argsort(-products[query_id], kind="stable")[:5].tolist(), 1
        )
        if products[query_id, neighbor_id] > 0
    ]
    assert_same_rows(top_k_dot_products(create_df(spark, rows, schema), 5), expected)
