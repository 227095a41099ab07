"""Tests for analyses on small synthetic inputs with hand-computed expected results."""

import math
import random
from datetime import UTC, date, datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from starword.plans import audiences, phrases, rankings, rating_stats, trends
from tests.support import assert_same_rows, create_df

MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
USER_SCHEMA = "user_id bigint, gender string, age int"
SECONDS_PER_DAY = 86_400


def rating(movie_id: int, value: float, ts: int = 0, user_id: int = 1) -> tuple:
    return user_id, movie_id, value, ts, 1


def review(review_id: str, text: str) -> tuple:
    return review_id, text, None, "POOL", "negative"


def test_burst_must_exceed_five_times_trailing_30_day_rate(spark):
    def make_daily_rows(movie: int, counts: dict[int, int]) -> list[tuple]:
        return [
            rating(movie, 4.0, day * SECONDS_PER_DAY)
            for day in counts
            for _ in range(counts[day])
        ]

    rows = (
        make_daily_rows(1, {1: 6, 31: 1})
        + make_daily_rows(2, {1: 5, 31: 1})
        + make_daily_rows(3, {0: 6, 31: 1})
    )
    bursts = trends.rating_burst_days(create_df(spark, rows, "ratings"), min_count=1)
    last_day = date(1970, 2, 1)
    expected = [(2, last_day, 1, 4.0, 5, 4.0), (3, last_day, 1, 4.0, 0, None)]
    assert_same_rows(bursts.filter(bursts.rating_date == last_day), expected)


def test_monthly_trend_treats_month_without_ratings_as_gap(spark):
    ratings_by_month = {(2020, 11): [1.0], (2020, 12): [2.0, 3.0], (2021, 2): [4.0]}
    rows = [
        rating(1, value, int(datetime(*month, 1, tzinfo=UTC).timestamp()))
        for month, values in ratings_by_month.items()
        for value in values
    ]
    movies = create_df(spark, [(1, "A", "Drama")], MOVIE_SCHEMA)
    assert_same_rows(
        trends.genre_monthly_trend(create_df(spark, rows, "ratings"), movies).drop(
            "genre"
        ),
        [
            (date(2020, 11, 1), 1, 1.0, None, 1.0),
            (date(2020, 12, 1), 2, 2.5, 1.0, 2.0),
            (date(2021, 2, 1), 1, 4.0, None, 3.0),
        ],
    )


def test_widely_spaced_late_ratings_merge_into_enclosing_session(spark):
    def make_sessions(timestamps):
        rows = [rating(1, 3.0, ts) for ts in timestamps]
        return trends.single_rating_sessions(create_df(spark, rows, "ratings"))

    existing = trends.merge_sessions(make_sessions(range(0, 18_001, 1800)))
    merged = trends.merge_sessions(
        existing.unionByName(make_sessions([2000, 15_000, 19_800, 21_601]))
    )
    expected = [(0, 19_800, 14), (21_601, 21_601, 1)]
    assert_same_rows(merged.select("first_ts", "last_ts", "total_ratings"), expected)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_user_sessions_are_merged_across_multiple_partitions(spark, monkeypatch):
    def make_sessions(timestamps):
        rows = [rating(1, 3.0, ts) for ts in timestamps]
        return trends.single_rating_sessions(create_df(spark, rows, "ratings"))

    monkeypatch.setattr(trends, "GAPS_PER_PERIOD", 8)
    gaps = random.Random(1).choices([0, 1, 900, 1799, 1800, 1801, 9000], k=3000)
    timestamps = list(accumulate([1800] * 100 + gaps))
    late_timestamps = [*timestamps[::7], 40_000, 47_000]
    expected = []
    for ts in sorted(timestamps + late_timestamps):
        extends_session = expected and ts <= expected[-1][1] + 1800
        first_ts, last_ts, count = expected.pop() if extends_session else (ts, ts, 0)
        expected.append((first_ts, max(last_ts, ts), count + 1))

    existing = trends.merge_sessions(make_sessions(timestamps))
    merged = trends.merge_sessions(existing.unionByName(make_sessions(late_timestamps)))
    assert_same_rows(merged.select("first_ts", "last_ts", "total_ratings"), expected)
    assert merged.select(spark_partition_id()).distinct().count() >= 8


def test_quartiles_are_interpolated_and_mode_ties_use_lowest_value(spark):
    rows = [rating(1, value) for value in (5.0, 1.0, 5.0, 1.0)] + [rating(2, 3.0)]
    assert_same_rows(
        rating_stats.movie_rating_distribution(create_df(spark, rows, "ratings")),
        [
            (1, 4, 1.0, 1.0, 3.0, 5.0, 5.0, 1.0, math.sqrt(16 / 3)),
            (2, 1, *[3.0] * 6, None),
        ],
    )


def test_weighted_ranking_favors_many_good_ratings_over_one_perfect_rating(spark):
    rows = [rating(1, 5.0), *[rating(2, 4.0)] * 5, *[rating(3, 2.0)] * 7]
    ratings = create_df(spark, rows, "ratings")
    movies = create_df(spark, [], MOVIE_SCHEMA)
    ranked = rankings.weighted_movie_ranking(ratings, movies)
    expected = [(2, 35 / 10, 1), (1, 20 / 6, 2), (3, 29 / 12, 3)]
    assert_same_rows(ranked.select("movie_id", "score", "place"), expected)


def test_gender_gap_t_value_is_null_when_both_groups_have_zero_variance(spark):
    users = create_df(spark, [(1, "M", 30), (2, "f", 30)], USER_SCHEMA)
    scores = {
        (1, 1): [0.1] * 3,
        (1, 2): [0.7] * 3,
        (2, 1): [3.0, 5.0],
        (2, 2): [1.0, 1.0],
    }
    rows = [
        rating(movie, value, 0, user)
        for movie, user in scores
        for value in scores[movie, user]
    ]
    gaps = audiences.movie_gender_gap(
        create_df(spark, rows, "ratings"), users, min_count=2
    )
    assert_same_rows(
        gaps.select("movie_id", "gap", "t_value"), [(1, -0.6, None), (2, 3.0, 3.0)]
    )


def test_cube_total_across_genres_counts_each_rating_once(spark):
    ratings = create_df(spark, [rating(1, 4.0), rating(2, 1.0)], "ratings")
    movies = create_df(
        spark, [(1, "A", "War|War|Drama"), (2, "B", "Drama")], MOVIE_SCHEMA
    )
    cube = audiences.genre_demographic_cube(
        ratings, create_df(spark, [(1, "X", None)], USER_SCHEMA), movies
    )
    segment = cube.filter("gender = 'other' AND age_group = 'unknown'").drop(
        "gender", "age_group"
    )
    assert_same_rows(
        segment, [("War", 2, 4.0, 1), ("Drama", 2, 2.5, 1), (None, 2, 2.5, 1)]
    )


def test_overlapping_stop_phrases_are_all_removed(spark):
    reviews = create_df(
        spark, [review("1", "so so so bad, so not the best")] * 2, "reviews"
    )
    stopwords = create_df(spark, [("So so",), ("the",), ("not the best",)], "stopwords")
    assert_same_rows(
        phrases.word_counts_without_stop_phrases(reviews, stopwords),
        [("so", 8, 2), ("bad", 2, 2), ("not", 2, 0), ("best", 2, 0)],
    )


def test_complaint_phrases_cannot_start_or_end_with_stopword(spark):
    reviews = create_df(spark, [review("1", "the lack of towels")], "reviews")
    actual = phrases.top_complaint_phrases(
        reviews, create_df(spark, [("the",), ("of",)], "stopwords")
    )
    assert_same_rows(actual, [("POOL", 3, "lack of towels", 1, 1)])
