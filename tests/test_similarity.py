"""Test movie and rater similarity against a brute-force comparison of all pairs."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starword.operators import similar_sets
from starword.plans import similarity
from starword.queries import ratings
from starword.sources.dataset import Dataset
from tests import plain
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_df,
    collect_tuples,
    write_dataset,
)


@pytest.mark.parametrize("busy_above", [0, 12])
def test_heavy_user_threshold_does_not_affect_similarity(spark, odd_data, busy_above):
    actual_df = similarity.similar_movies(
        Dataset(spark, odd_data).ratings, busy_above=busy_above
    )
    assert_matches_reference_sql(actual_df, "similar_movies", odd_data)


def test_cosine_similarity_with_many_heavy_users_matches_dense_matrix(spark):
    rng = np.random.default_rng(1)
    is_rated = rng.random((340, 1500)) < np.repeat([0.4, 0.01], [40, 300])[:, None]
    scores = rng.integers(-2, 11, is_rated.shape) / 2 * is_rated
    rows = [
        (user, movie, scores[user, movie], 0, 1)
        for user, movie in np.argwhere(is_rated).tolist()
    ]
    norms = np.linalg.norm(scores, axis=0)
    common_raters = is_rated.T.astype(float) @ is_rated
    cosines = scores.T @ scores / np.outer(norms, norms)
    expected = []
    for movie, row in enumerate(cosines):
        order = np.argsort(-row.round(9), kind="stable")
        neighbours = order[(common_raters[movie, order] >= 5) & (order != movie)][
            :5
        ].tolist()
        for rank, other in enumerate(neighbours, 1):
            expected.append(
                (
                    movie,
                    other,
                    int(common_raters[movie, other]),
                    float(row[other]),
                    rank,
                )
            )
    assert_same_rows(
        similarity.similar_movies(create_df(spark, rows, "ratings")), expected
    )


@pytest.mark.usefixtures("many_partitions", "no_broadcast")
def test_prefix_selection_splits_hot_key_across_tasks(spark):
    rows = [(0, item, 3000, 3000 - item) for item in range(3000)]
    rows += [(owner, item, 10, 1) for owner in range(1, 601) for item in range(10)]
    counts_df = create_df(spark, rows, "owner long, item long, size long, count long")
    prefix_df = similar_sets._select_prefix_items(counts_df, 0.1).filter("owner = 0")
    items, partition_ids = zip(
        *collect_tuples(prefix_df.select("item", spark_partition_id()))
    )
    assert sorted(items) == list(range(299, 3000)) and len(set(partition_ids)) > 1


def assert_finds_similar_raters(spark, data_dir, planted_pairs):
    movie_sets = {
        user: seen
        for user, seen in plain.movies_by_user(data_dir).items()
        if len(seen) >= 10
    }
    true_pairs = set()
    for a, b in combinations(sorted(movie_sets), 2):
        overlap = len(movie_sets[a] & movie_sets[b])
        jaccard = overlap / (len(movie_sets[a]) + len(movie_sets[b]) - overlap)
        if jaccard >= 0.6:
            true_pairs.add((a, b, overlap, jaccard))

    actual = collect_tuples(ratings.approx_similar_raters(spark, data_dir))
    assert len(true_pairs) >= planted_pairs
    assert len(actual) == len(set(actual)) and set(actual) <= true_pairs
    false_negatives = true_pairs - set(actual)
    assert len(false_negatives) <= math.ceil(0.03 * len(true_pairs))
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_similar_raters_on_sample_data(spark, medium_data):
    assert_finds_similar_raters(spark, medium_data, planted_pairs=14)


def test_similar_raters_with_duplicate_sets_and_pairs_at_threshold(spark, tmp_path):
    rng = random.Random(1)
    movie_sets = (
        [range(12)] * 40
        + [range(1, 13)] * 3
        + [range(9)] * 2
        + [range(3000), range(500, 3200)]
    )
    for _ in range(1000):
        movies = rng.sample(range(10**6), 15)
        movie_sets += [movies[:12], movies[3:]]
    rng.shuffle(movie_sets)
    rows = [
        (user, movie, 3.0, 0, 1)
        for user, movies in enumerate(movie_sets, -5)
        for movie in movies
    ]
    edge_case_rows = [
        (None, 1, 3.0, 0, 1),
        (1, None, 3.0, 0, 1),
        (1, -1, math.nan, 0, 1),
        *rows[:50],
    ]
    data_dir = write_dataset(tmp_path, ratings=rows + edge_case_rows)
    assert_finds_similar_raters(
        spark, data_dir, planted_pairs=math.comb(43, 2) + 1 + 1000
    )


def test_similar_raters_with_shared_popular_movies(spark, tmp_path):
    rng = random.Random(1)
    popular_movies = list(range(7))
    movie_sets = []
    for _ in range(400):
        rare_movies = rng.sample(range(100, 10**6), 6)
        movie_sets += [
            popular_movies + rare_movies[:3],
            popular_movies + rare_movies[2:],
        ]
    rows = [
        (user, movie, 3.0, 0, 1)
        for user, movies in enumerate(movie_sets)
        for movie in movies
    ]
    assert_finds_similar_raters(
        spark, write_dataset(tmp_path, ratings=rows), planted_pairs=400
    )
