"""Tests that sketches stay within their error bounds, even on inputs too large to store exactly."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations

import pytest

from starword.queries import ratings, reviews
from tests import odd_rows, plain
from tests.support import collect_tuples, write_dataset


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Write a dataset whose users, IDs and words exceed sketch capacity, plus edge-case rows."""
    rng = random.Random(1)
    genres = ["Wide", "Wide|Half", "Wide|Half|Half|", "Apart", ""]
    rating_rows = [
        (
            rng.randrange(90_000),
            rng.choice([0, 0, 1, 2, 4]),
            3.0,
            rng.randrange(10**8),
            1,
        )
        for _ in range(120_000)
    ]
    rating_rows += [(-user, 3, 3.0, 0, 1) for user in range(1, 4)]

    def generate_review() -> str:
        common_words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(4)]
        return " ".join(
            [*common_words, "the", *[f"rare{rng.random()}" for _ in range(3)]]
        )

    review_rows = [
        (
            str(i // 2),
            generate_review(),
            rng.choice("AAB"),
            rng.choice(["X", None]),
            "positive",
        )
        for i in range(60_000)
    ]
    movie_rows = [
        *odd_rows.MOVIES,
        *[(movie_id, "Title", entry) for movie_id, entry in enumerate(genres)],
    ]
    return write_dataset(
        tmp_path_factory.mktemp("sketched"),
        ratings=rating_rows + odd_rows.RATINGS,
        movies=[(line_no, *movie) for line_no, movie in enumerate(movie_rows)],
        reviews=review_rows + odd_rows.REVIEWS,
        stopwords=[(entry,) for entry in odd_rows.STOPWORDS],
    )


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.03 * scale, 1)


def test_genre_audience(spark, data):
    genres = plain.genres_by_movie(data)
    audiences = defaultdict(set)
    for row in plain.read_ratings_with_timestamp(data):
        for genre in genres[row.movie_id] if row.user_id is not None else ():
            audiences[genre, datetime.fromtimestamp(row.ts, UTC).year].add(row.user_id)
            audiences[genre, None].add(row.user_id)
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(ratings.approx_genre_audience(spark, data))
    }
    assert actual.keys() == audiences.keys()
    assert all(
        is_within_tolerance(actual[key], len(users), len(users))
        for key, users in audiences.items()
    )


def test_genre_audience_overlap(spark, data):
    genres = plain.genres_by_movie(data)
    audiences = defaultdict(set)
    for row in plain.read_ratings_with_user(data):
        for genre in genres[row.movie_id]:
            audiences[genre].add(row.user_id)
    actual = sorted(collect_tuples(ratings.approx_genre_audience_overlap(spark, data)))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, union, intersection in actual:
        exact_union = len(audiences[a] | audiences[b])
        assert is_within_tolerance(union, exact_union, exact_union)
        assert (
            is_within_tolerance(
                intersection, len(audiences[a] & audiences[b]), exact_union
            )
            and 0 <= intersection <= union
        )


def test_review_counts(spark, data):
    review_rows = plain.table(data, "reviews")
    groups = {
        (dimension, label): rows
        for dimension in ("category", "aspect", "sentiment")
        for label, rows in plain.grouped(review_rows, dimension).items()
    }
    actual = collect_tuples(reviews.approx_review_counts(spark, data))
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for dimension, label, num_rows, estimate in actual:
        exact = len({row.id for row in groups[dimension, label]} - {None})
        assert num_rows == len(groups[dimension, label]) and is_within_tolerance(
            estimate, exact, exact
        )


@pytest.mark.usefixtures("many_partitions")
def test_frequent_words(spark, data):
    stopwords = plain.stopwords(data)
    rows_with_id = [row for row in plain.table(data, "reviews") if row.id is not None]
    counts = Counter(
        word for row in rows_with_id for word in plain.words(row.review, stopwords)
    )
    total = counts.total()
    actual = collect_tuples(reviews.approx_frequent_words(spark, data))
    frequent_words = {word for word, count in counts.items() if count > 0.001 * total}
    assert frequent_words and frequent_words <= {row[0] for row in actual}
    for word, estimate, reported_total in actual:
        assert reported_total == total and counts[word] >= 0.0009 * total
        assert abs(estimate - counts[word]) <= 0.0001 * total


def test_movie_rating_timeline(spark, data):
    by_movie = plain.grouped(plain.read_ratings_with_timestamp(data), "movie_id")
    actual = collect_tuples(ratings.approx_movie_rating_timeline(spark, data))
    assert sorted(row[0] for row in actual) == sorted(
        m for m in by_movie if len(by_movie[m]) >= 5
    )
    for movie, count, *estimates in actual:
        timestamps = sorted(row.ts for row in by_movie[movie])
        assert count == len(timestamps) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in timestamps[max(min_rank - 1, 0) : max_rank + 1]
