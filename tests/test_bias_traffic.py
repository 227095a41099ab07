"""Tests that fitting biases does not reshuffle the partitioned ratings."""

from starword.plans.rating_graph import debiased_movie_scores
from tests.traffic import NUM_RATINGS, create_uniform_ratings, measure_io


def test_user_biases_are_not_shuffled(spark, no_broadcast):
    metrics = measure_io(
        spark, lambda: debiased_movie_scores(create_uniform_ratings(spark)).collect()
    )
    assert metrics.rows < 3 * NUM_RATINGS
