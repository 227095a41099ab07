"""Tests that movie pairs are aggregated within tasks and shuffled rating lists stay compact."""

import math
import random

import pytest

from starword.functions.numbers import RATING_SCALE
from starword.operators import cosines
from starword.plans.similarity import similar_movies
from starword.sources.dataset import Dataset
from tests.support import assert_matches_reference_sql, assert_same_rows, create_df
from tests.traffic import measure_io


def test_pairs_with_too_few_common_users_are_never_shuffled(spark):
    rng = random.Random(1)
    user_movies = [rng.sample(range(3000), 60) for _ in range(500)]
    rows = [
        (user, movie, 3.0, 0, 1)
        for user, movies in enumerate(user_movies)
        for movie in movies
    ]
    metrics = measure_io(
        spark, lambda: similar_movies(create_df(spark, rows, "ratings")).collect()
    )
    assert metrics.rows < len(user_movies) * math.comb(60, 2) / 4


def test_tied_pairs_from_heavy_users_are_pruned_before_shuffle(spark):
    rows = [(user, movie, 3.0, 0, 1) for user in range(5) for movie in range(1500)]
    actual = []
    ratings_df = create_df(spark, rows, "ratings")
    metrics = measure_io(
        spark, lambda: actual.extend(similar_movies(ratings_df).collect())
    )
    assert metrics.rows < math.comb(1500, 2) / 4
    assert sorted(
        (row.movie_id, row.place, row.similar_movie_id) for row in actual
    ) == [
        (movie, rank + 1, rank + (rank >= movie))
        for movie in range(1500)
        for rank in range(5)
    ]


def test_block_size_does_not_affect_similarities(
    spark, odd_data, monkeypatch, no_broadcast
):
    monkeypatch.setattr(cosines, "PAIRS_PER_BLOCK", 1000)
    result_df = similar_movies(Dataset(spark, odd_data).ratings)
    assert_matches_reference_sql(result_df, "similar_movies", odd_data)


def test_replicated_lists_omit_full_scores_and_popular_item_norms(spark, monkeypatch):
    monkeypatch.setattr(cosines, "PAIRS_PER_BLOCK", 100_000)
    rng = random.Random(1)
    rows = [
        (user, movie, rng.choice(RATING_SCALE), 0, 1)
        for user in range(1000)
        for movie in rng.sample(range(10_000), 100)
    ]
    metrics = measure_io(
        spark, lambda: similar_movies(create_df(spark, rows, "ratings")).collect()
    )
    assert metrics.bytes < 5 * 1000 * math.comb(100, 2)


@pytest.mark.parametrize(("popular_items", "score_codes"), [(0, 1), (20, 6)])
def test_norm_and_score_encoding_does_not_affect_similarities(
    spark, odd_data, monkeypatch, popular_items, score_codes
):
    monkeypatch.setattr(cosines, "POPULAR_ITEMS", popular_items)
    monkeypatch.setattr(cosines, "SCORE_CODES", score_codes)
    result_df = similar_movies(Dataset(spark, odd_data).ratings, busy_above=3)
    assert_matches_reference_sql(result_df, "similar_movies", odd_data)


def test_drops_invalid_ratings_and_averages_duplicates(spark):
    invalid = [
        (None, 1, 4.0),
        (1, None, 4.0),
        (1, 1, None),
        (1, 2, math.nan),
        (2, 2, math.inf),
    ]
    duplicates = [(user, 1, rating) for user in range(5) for rating in (1.0, 1.0, 2.0)]
    out_of_range = [
        (user, 2, rating) for user, rating in enumerate([-70.1, 0.0, 0.0, 0.0, 0.0])
    ]

    def compute_similarities(rows):
        return similar_movies(
            create_df(spark, [(*row, 0, 1) for row in rows], "ratings")
        )

    cosine = -1 / math.sqrt(5)
    expected = [(1, 2, 5, cosine, 1), (2, 1, 5, cosine, 1)]
    assert_same_rows(
        compute_similarities(invalid + duplicates + out_of_range), expected
    )
    assert_same_rows(compute_similarities(invalid), [])
    assert_same_rows(compute_similarities([]), [])


def test_nan_similarity_from_overflow_ranks_first(spark):
    rows = [
        (user, movie, 1e200 if movie in (0, 59) else 3.0, 0, 1)
        for user in range(5)
        for movie in range(60)
    ]
    nan_df = similar_movies(create_df(spark, rows, "ratings")).filter(
        "isnan(similarity)"
    )
    assert_same_rows(nan_df, [(0, 59, 5, math.nan, 1), (59, 0, 5, math.nan, 1)])
