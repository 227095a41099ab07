"""Analytical queries over the stored ratings, movies and users tables."""

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import publishing
from starword.plans import (
    audiences,
    audits,
    estimates,
    rankings,
    rating_graph,
    rating_stats,
    similarity,
    trends,
)
from starword.runtime.scratch import scratch_path
from starword.sources.dataset import Dataset


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each rated movie."""
    dataset = Dataset(spark, data_dir)
    return rating_stats.movie_rating_stats(dataset.ratings, dataset.movies)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each genre."""
    dataset = Dataset(spark, data_dir)
    return rating_stats.genre_rating_stats(dataset.ratings, dataset.movies)


def movie_rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating by gender."""
    dataset = Dataset(spark, data_dir)
    return rating_stats.movie_rating_by_gender(
        dataset.ratings, dataset.users, dataset.movies
    )


def movie_rating_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating for each of the four age groups."""
    dataset = Dataset(spark, data_dir)
    return rating_stats.movie_rating_by_age_group(
        dataset.ratings, dataset.users, dataset.movies
    )


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide table of each movie's mean rating overall, by gender and by age group."""
    return publishing.movie_scorecard(spark, data_dir, scratch_path(spark, "scorecard"))


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each pair of co-occurring genres."""
    dataset = Dataset(spark, data_dir)
    return rating_stats.genre_pair_ratings(dataset.ratings, dataset.movies)


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, mode and standard deviation of each movie's ratings."""
    return rating_stats.movie_rating_distribution(Dataset(spark, data_dir).ratings)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated movies per genre."""
    dataset = Dataset(spark, data_dir)
    return rankings.top_movies_per_genre(dataset.ratings, dataset.movies)


def top_movies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated movies per gender and age group."""
    dataset = Dataset(spark, data_dir)
    return rankings.top_movies_per_segment(
        dataset.ratings, dataset.users, dataset.movies
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by a weighted mean that is robust to low rating counts."""
    dataset = Dataset(spark, data_dir)
    return rankings.weighted_movie_ranking(dataset.ratings, dataset.movies)


def unseen_movies_for_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated movies in each user's segment that the user has not rated."""
    dataset = Dataset(spark, data_dir)
    return rankings.unseen_movies_for_segment(dataset.ratings, dataset.users)


def genre_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of mean rating and audience size by genre, gender and age group."""
    dataset = Dataset(spark, data_dir)
    return audiences.genre_demographic_cube(
        dataset.ratings, dataset.users, dataset.movies
    )


def movie_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating gap between men and women and its statistical significance."""
    dataset = Dataset(spark, data_dir)
    return audiences.movie_gender_gap(dataset.ratings, dataset.users)


def occupation_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most overrepresented genres in each occupation's ratings."""
    dataset = Dataset(spark, data_dir)
    return audiences.occupation_favourite_genres(
        dataset.ratings, dataset.users, dataset.movies
    )


def release_decade_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics by release decade and age group."""
    dataset = Dataset(spark, data_dir)
    return audiences.release_decade_by_age_group(
        dataset.ratings, dataset.users, dataset.movies
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rater's activity, mean rating relative to all raters, and most rated genre."""
    dataset = Dataset(spark, data_dir)
    return audiences.user_rating_profiles(dataset.ratings, dataset.movies)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's monthly mean rating, prior-month mean and three-month moving average."""
    dataset = Dataset(spark, data_dir)
    return trends.genre_monthly_trend(dataset.ratings, dataset.movies)


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's cumulative mean rating and count for every day it was rated."""
    return trends.movie_running_average(Dataset(spark, data_dir).ratings)


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a movie's rating count spiked above its baseline."""
    return trends.rating_burst_days(Dataset(spark, data_dir).ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar movies for each movie, based on user ratings."""
    return similarity.similar_movies(Dataset(spark, data_dir).ratings)


def approx_similar_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who rated nearly identical sets of movies."""
    return similarity.similar_raters(Dataset(spark, data_dir).ratings)


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, adjusted for user bias."""
    return rating_graph.debiased_movie_scores(Dataset(spark, data_dir).ratings)


def movie_walk_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by random-walk centrality over users' movie-to-movie paths."""
    return rating_graph.movie_walk_centrality(Dataset(spark, data_dir).ratings)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's connected component in the user-movie graph."""
    return rating_graph.rating_graph_components(Dataset(spark, data_dir).ratings)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from stored sketches."""
    sketches = publishing.genre_audience_sketches(
        spark, data_dir, scratch_path(spark, "sketches")
    )
    return estimates.genre_audience(sketches)


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    dataset = Dataset(spark, data_dir)
    return estimates.genre_audience_overlap(dataset.ratings, dataset.movies)


def approx_movie_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each movie's rating timestamps."""
    return estimates.movie_rating_timeline(Dataset(spark, data_dir).ratings)


def rating_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each shard for nulls, invalid ratings and timestamps, unknown IDs and duplicates."""
    dataset = Dataset(spark, data_dir)
    return audits.rating_shard_audit(
        dataset.ratings, dataset.table("users"), dataset.table("movies")
    )


def unmatched_ids_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie and user IDs found in the ratings or their dimension table, but not both."""
    dataset = Dataset(spark, data_dir)
    return audits.unmatched_ids(
        dataset.ratings, dataset.table("users"), dataset.table("movies")
    )
