"""Test that the recommender does not repeatedly shuffle ratings during training or inference."""

import pytest

from starword.models.recommender import AudienceRecommender
from tests.traffic import NUM_RATINGS, create_uniform_ratings, measure_io

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_fit_shuffles_user_movie_pairs_once(spark):
    pairs_df = create_uniform_ratings(spark).drop("rating")
    assert (
        measure_io(spark, lambda: AudienceRecommender.fit(pairs_df)).rows
        < 2 * NUM_RATINGS
    )


def test_recommend_prunes_ratings_of_non_candidate_movies(spark):
    seen_df = spark.range(100_000).selectExpr(
        "id div 200 AS user_id", "id % 5000 AS movie_id"
    )
    model = AudienceRecommender(
        spark.range(500).selectExpr(
            "id AS user_id", "0 AS audience", "200 AS num_movies"
        ),
        spark.range(5000).selectExpr(
            "id AS movie_id", "0 AS audience", "id + 1 AS rank"
        ),
    )
    actual = []
    assert (
        measure_io(
            spark, lambda: actual.extend(model.recommend(seen_df).collect())
        ).rows
        < 150_000
    )
    assert sorted(row.movie_id for row in actual if row.user_id == 0) == list(
        range(200, 210)
    )
