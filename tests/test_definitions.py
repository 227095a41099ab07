"""Tests that queries with a SQL definition match their reference SQL results."""

import pytest

from starword.queries import named_queries
from tests.support import assert_matches_reference_sql

QUERIES = named_queries()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["movie_scorecard", "user_rating_profiles", "unseen_movies_for_segment"]
)
def test_matches_reference_sql_on_skewed_data_without_broadcast(
    spark, skewed_data, name
):
    assert_matches_reference_sql(QUERIES[name](spark, skewed_data), name, skewed_data)
