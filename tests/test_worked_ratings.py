"""Tests for rating queries on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from starword.queries import ratings as queries
from tests.support import assert_same_rows, write_dataset

SECONDS_PER_DAY = 86_400
MAX_TIMESTAMP = 4_102_444_799


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rating, movie and user rows.

    Movies are (id, title, genres) tuples and users are (id, gender, age, occupation) tuples.
    """

    def run_query(query, ratings, movies=(), users=()):
        movie_rows = [(line_number, *movie) for line_number, movie in enumerate(movies)]
        user_rows = [
            (line_number, *user, None) for line_number, user in enumerate(users)
        ]
        data_dir = write_dataset(
            tmp_path, ratings=ratings, movies=movie_rows, users=user_rows
        )
        return query(spark, data_dir)

    return run_query


def make_rating_rows(
    user_id: int | None, movie_id: int | None, *values: float | None
) -> list[tuple]:
    return [(user_id, movie_id, value, 0, 1) for value in values]


def test_top_movies_per_genre(run):
    ratings = [
        row for movie in range(1, 7) for row in make_rating_rows(1, movie, *[4.0] * 5)
    ]
    ratings += make_rating_rows(None, 7, 5.0, 5.0, 5.0, 5.0, 1.0) + make_rating_rows(
        1, 8, *[5.0] * 4, None, math.nan
    )
    movies = [(movie, f"M{movie}", "War") for movie in range(1, 9)] + [
        (7, None, "War||War|")
    ]
    assert_same_rows(
        run(queries.top_movies_per_genre, ratings, movies),
        [
            ("", 7, "UnknownMovie(7)", 4.2, 5, 1),
            ("War", 7, "UnknownMovie(7)", 4.2, 5, 1),
            ("War", 1, "M1", 4.0, 5, 2),
            ("War", 2, "M2", 4.0, 5, 3),
            ("War", 3, "M3", 4.0, 5, 4),
            ("War", 4, "M4", 4.0, 5, 5),
        ],
    )


def test_top_movies_per_segment(run):
    users = [(1, "F", 18, 0), (1, "m", None, 0), (2, "M", 19, 0)]
    users += [(3, "M ", 18, 0), (4, "F", None, 0)]
    ratings = make_rating_rows(1, 9, *[3.0] * 5) + make_rating_rows(
        1, 2, 1.0, 2.0, 3.0, 4.0, 5.0
    )
    ratings += make_rating_rows(1, 3, *[5.0] * 4)
    ratings += (
        make_rating_rows(2, 3, *[2.0] * 5)
        + make_rating_rows(3, 3, *[1.0] * 5)
        + make_rating_rows(4, 3, *[1.0] * 5)
    )
    assert_same_rows(
        run(
            queries.top_movies_per_segment,
            ratings,
            [(2, "Two", None), (3, "Three", None)],
            users,
        ),
        [
            ("M", "0-18", 2, "Two", 3.0, 5, 1),
            ("M", "0-18", 9, "UnknownMovie(9)", 3.0, 5, 2),
            ("M", "18-35", 3, "Three", 2.0, 5, 1),
        ],
    )


def test_genre_pair_ratings(run):
    movies = [
        (1, "", "b|A|b"),
        (2, "", " A | b"),
        (3, "", "|A"),
        (4, "", None),
        (5, "", "X|Y"),
    ]
    ratings = (
        make_rating_rows(1, 1, 1.0, 1.0, 1.0)
        + make_rating_rows(1, 2, 5.0)
        + make_rating_rows(None, 3, 2.5)
        + make_rating_rows(1, 4, 3.0)
    )
    expected = [("A", "b", 2, 4, 2.0), ("", "A", 1, 1, 2.5)]
    assert_same_rows(
        run(queries.genre_pair_ratings, ratings + make_rating_rows(1, 9, 1.0), movies),
        expected,
    )


def test_occupation_favourite_genres(run):
    movies = [(1, "", "B|A"), (2, "", "C")]
    users = [(1, "M", 1, 7), (2, "M", 1, 0), (3, "M", 1, None)]
    ratings = (
        make_rating_rows(1, 1, *[4.0] * 5)
        + make_rating_rows(1, 2, *[1.0] * 4)
        + make_rating_rows(2, 2, *[2.0] * 6)
    )
    assert_same_rows(
        run(
            queries.occupation_favourite_genres,
            ratings + make_rating_rows(3, 1, 1.0),
            movies,
            users,
        ),
        [
            (7, "A", 5, 4.0, 20 / 14, 1),
            (7, "B", 5, 4.0, 20 / 14, 2),
            (0, "C", 6, 2.0, 2.0, 1),
        ],
    )


def test_release_decade_by_age_group(run):
    titles = ["A (1999)", "B (1990) \t", "C (2000)", "D (1999) again", None]
    users = [(1, "X", 50, 0), (2, "F", 51, 0), (3, "F", None, 0)]
    ratings = [
        row for movie in range(6) for row in make_rating_rows(1, movie, movie + 1.0)
    ]
    ratings += (
        make_rating_rows(1, 0, 6.0)
        + make_rating_rows(2, 2, 0.5)
        + make_rating_rows(3, 2, 5.0)
    )
    movies = [(movie, title, None) for movie, title in enumerate(titles)]
    assert_same_rows(
        run(queries.release_decade_by_age_group, ratings, movies, users),
        [
            (1990, "35-50", 2, 3, 3.0),
            (2000, "35-50", 1, 1, 3.0),
            (None, "35-50", 2, 2, 4.5),
            (2000, "50+", 1, 1, 0.5),
        ],
    )


def test_user_rating_profiles(run):
    movies = [(1, "", "a"), (2, "", "Z|Z"), (3, "", None)]
    ratings = (
        make_rating_rows(1, 1, 4.0, 4.0)
        + make_rating_rows(None, 1, 1.0)
        + make_rating_rows(1, 2, 1.0)
    )
    ratings += make_rating_rows(2, 3, 2.0, None)
    expected = [(1, 3, 2, 3.0, 7 / 3, "Z"), (2, 1, 1, 2.0, 2.0, None)]
    assert_same_rows(run(queries.user_rating_profiles, ratings, movies), expected)


def test_movie_scorecard(run):
    movies = [
        (1, "Old", None),
        (1, "New", None),
        (2, "Unrated", None),
        (None, "No id", None),
    ]
    users = [(1, "m", 35, 0), (1, "m", None, 0), (2, "X", 36, 0), (3, "F", None, 0)]
    ratings = (
        make_rating_rows(1, 1, 1.0)
        + make_rating_rows(2, 1, 2.0)
        + make_rating_rows(3, 1, 4.0)
        + make_rating_rows(None, 1, 5.0)
    )
    assert_same_rows(
        run(
            queries.movie_scorecard,
            ratings + make_rating_rows(9, 3, 3.0),
            movies,
            users,
        ),
        [
            (1, "New", 4, 3.0, 1.0, 4.0, None, 1.0, 2.0, None),
            (2, "Unrated", 0, *[None] * 7),
            (3, "UnknownMovie(3)", 1, 3.0, *[None] * 6),
        ],
    )


def test_movie_running_average(run):
    rating_ts_pairs = [
        (5.0, SECONDS_PER_DAY),
        (1.0, 0),
        (3.0, SECONDS_PER_DAY - 1),
        (3.0, MAX_TIMESTAMP),
    ]
    rating_ts_pairs += [(1.0, MAX_TIMESTAMP + 1), (1.0, -1), (1.0, None), (None, 0)]
    assert_same_rows(
        run(
            queries.movie_running_average,
            [(None, 1, *row, 1) for row in rating_ts_pairs],
        ),
        [
            (1, date(1970, 1, 1), 2, 2.0, 2, 2.0),
            (1, date(1970, 1, 2), 1, 5.0, 3, 3.0),
            (1, date(2099, 12, 31), 1, 3.0, 4, 3.0),
        ],
    )


def test_rating_shard_audit(run):
    ratings = [
        (1, 1, 0.5, 0, 2),
        (1, 1, 0.5, 0, 1),
        (1, 1, 0.5, 0, 2),
        (9, 1, 5.5, -1, 1),
    ]
    ratings += [(None, None, math.nan, None, 2)] * 2 + [(1, 9, 5.0, MAX_TIMESTAMP, 3)]
    assert_same_rows(
        run(
            queries.rating_shard_audit, ratings, [(1, "", "")] * 2, [(1, "M", 1, 1)] * 2
        ),
        [
            (1, 2, 0, 0, 0, 1, 1, 1, 0, 0),
            (2, 4, 2, 2, 2, 0, 2, 0, 0, 3),
            (3, 1, 0, 0, 0, 0, 0, 0, 1, 0),
        ],
    )


def test_unmatched_ids_audit(run):
    ratings = (
        make_rating_rows(1, 1, None)
        + make_rating_rows(2, 3, 1.0, 1.0)
        + make_rating_rows(None, 3, 1.0)
        + make_rating_rows(1, None, 1.0)
    )
    movies = [(movie, "", "") for movie in (1, 2, 2, None)]
    users = [(user, "M", 1, 1) for user in (1, 3, None)]
    assert_same_rows(
        run(queries.unmatched_ids_audit, ratings, movies, users),
        [
            ("unknown_movie", 3, 3),
            ("unrated_movie", 2, 2),
            ("unknown_user", 2, 2),
            ("silent_user", 3, 1),
        ],
    )


def test_similar_movies(run):
    scores = {
        1: [1.0] * 5,
        2: [2.0] * 5,
        3: [2.0] * 5 + [4.0],
        4: [None, *[1.0] * 4],
        5: [0.0] * 5,
    }
    ratings = [
        (user, movie, v, 0, 1)
        for movie in scores
        for user, v in enumerate(scores[movie])
    ]
    ratings += make_rating_rows(0, 2, 1.0, 3.0) + make_rating_rows(None, 4, 1.0)
    partial_similarity = math.sqrt(5) / 3
    assert_same_rows(
        run(queries.similar_movies, ratings),
        [
            (1, 2, 5, 1.0, 1),
            (1, 3, 5, partial_similarity, 2),
            (2, 1, 5, 1.0, 1),
            (2, 3, 5, partial_similarity, 2),
            (3, 1, 5, partial_similarity, 1),
            (3, 2, 5, partial_similarity, 2),
        ],
    )
