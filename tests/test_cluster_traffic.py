"""Tests that genre profile aggregation keeps task size bounded as the ratings grow."""

from starword.models.clusters import genre_profiles
from starword.runtime import sizing
from tests.traffic import create_uniform_ratings, measure_io


def test_genre_profile_task_count_scales_with_ratings(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    movies_df = spark.range(101).selectExpr(
        "id AS movie_id", "concat('A|G', id % 7) AS genres"
    )
    metrics = measure_io(
        spark,
        lambda: genre_profiles(create_uniform_ratings(spark), movies_df).collect(),
    )
    assert metrics.most_read_by_a_task < 4000
