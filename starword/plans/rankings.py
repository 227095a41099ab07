"""Movie rankings: overall, by genre, by user segment, and among a user's unrated movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc

from starword.operators.aggregates import mean_and_count, pooled_aggregates
from starword.operators.ordered import with_row_number
from starword.operators.ranking import order_by_count, top_k_per_group
from starword.operators.unseen import top_k_unseen
from starword.plans.rating_steps import (
    attach_titles,
    filter_ratings_with_user,
    join_genres,
    enrich_ratings,
    movie_totals,
    user_segments,
)
from starword.runtime.scratch import materialize, materialize_to_parquet


def top_rated_movie(
    ratings: DataFrame, movies: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return the movie with the highest mean and at least ``min_count`` ratings, if there is one.

    Ties are broken by the lowest movie id.
    """
    eligible = _filter_by_min_count(movie_totals(ratings), min_count)
    top_movie = order_by_count(eligible, "avg_rating", "movie_id").limit(1)
    return attach_titles(
        top_movie.select("movie_id", "avg_rating", "total_ratings"), movies
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, requiring ``min_count`` ratings."""
    eligible = _filter_by_min_count(movie_totals(ratings), min_count)
    candidates = join_genres(eligible, movies, distinct=True)
    return _top_movies_per_group(candidates, ["genre"], k, movies)


def top_movies_per_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = 5,
    min_count: int = 5,
) -> DataFrame:
    """Return the top ``k`` movies per gender and age group, using only that segment's ratings."""
    segment_keys = ["gender", "age_group"]
    enriched = enrich_ratings(
        filter_ratings_with_user(ratings), user_segments(users).dropna(), "user_id"
    )
    candidates = _filter_by_min_count(
        mean_and_count(enriched, [*segment_keys, "movie_id"]), min_count
    )
    return _top_movies_per_group(candidates, segment_keys, k, movies)


def weighted_movie_ranking(
    ratings: DataFrame, movies: DataFrame, prior_ratings: int = 5
) -> DataFrame:
    """Rank rated movies by Bayesian average, with ``prior_ratings`` ratings at the global mean."""
    totals = materialize(movie_totals(ratings))
    global_mean = totals.agg(*pooled_aggregates()).select("avg_rating").scalar()
    smoothed_sum = col("rating_sum") + prior_ratings * global_mean
    score = smoothed_sum / (col("total_ratings") + prior_ratings)
    scored = totals.select(
        "movie_id", "total_ratings", "avg_rating", score.alias("score")
    )
    rounded = scored.withColumn("rounded_score", F.round("score", 9))
    ranked = with_row_number(rounded, [], [desc("rounded_score"), "movie_id"], "place")
    return attach_titles(ranked.drop("rounded_score"), movies)


def unseen_movies_for_segment(
    ratings: DataFrame, users: DataFrame, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Recommend to each user the top ``k`` movies in their segment that they have not rated.

    Users with unknown gender or age are excluded.
    """
    segment = concat_ws(" ", "gender", "age_group").alias("segment")
    segmented_users = materialize(
        user_segments(users).dropna().select("user_id", segment)
    )
    valid_ratings = filter_ratings_with_user(ratings)
    totals = mean_and_count(
        enrich_ratings(valid_ratings, segmented_users, "user_id"),
        ["segment", "movie_id"],
    )
    candidates = _filter_by_min_count(totals, min_count).select(
        "segment", "movie_id", col("avg_rating").alias("segment_avg")
    )
    ranking = with_row_number(
        candidates, ["segment"], [desc("segment_avg"), "movie_id"], "rank"
    )
    recommendations = top_k_unseen(
        segmented_users,
        materialize_to_parquet(ranking),
        valid_ratings,
        k,
        person="user_id",
        group="segment",
        item="movie_id",
    )
    return recommendations.select("user_id", "movie_id", "segment_avg", "place")


def _filter_by_min_count(totals: DataFrame, min_count: int) -> DataFrame:
    return totals.filter(col("total_ratings") >= min_count)


def _top_movies_per_group(
    totals: DataFrame, keys: list[str], k: int, movies: DataFrame
) -> DataFrame:
    top_movies = top_k_per_group(totals, keys, "avg_rating", k, "movie_id")
    projected = top_movies.select(
        *keys, "movie_id", "avg_rating", "total_ratings", "place"
    )
    return attach_titles(projected, movies)
