"""Tests that alternating fits do not reshuffle the ratings, regardless of table size."""

import pytest
from pyspark.sql import functions as F

from starword.models.taste import MatrixFactorizationModel
from starword.operators import joins
from tests.support import assert_same_rows, collect_tuples
from tests.traffic import NUM_RATINGS, create_uniform_ratings, measure_io

pytestmark = pytest.mark.usefixtures("no_broadcast")


def test_matrix_factorization_shuffles_ratings_once(spark):
    assert (
        measure_io(
            spark, lambda: MatrixFactorizationModel.fit(create_uniform_ratings(spark))
        ).rows
        < 2 * NUM_RATINGS
    )


@pytest.mark.parametrize("user", ["id % 1000", "if(id % 3 = 0, 1, id % 1000)"])
def test_aggregation_in_small_blocks_matches_plain_joins(spark, monkeypatch, user):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 2500)
    monkeypatch.setattr(joins, "BLOCK_TOTALS_BYTES", 0)
    facts = spark.range(30_000).selectExpr(
        "nullif(id % 70, 5) AS movie", f"{user} AS user"
    )
    movies = spark.range(60).selectExpr("id AS movie", "id AS n")
    total = F.sum("n").alias("n")
    users = facts.join(movies, "movie").groupBy("user").agg(total)
    expected = collect_tuples(facts.join(users, "user").groupBy("movie").agg(total))
    with joins.alternating_lookups(facts, "movie", "user", 1) as (
        movie_lookup,
        user_lookup,
    ):
        actual = user_lookup.grouped(movie_lookup.grouped(movies).agg(total)).agg(total)
        assert_same_rows(actual, expected)
