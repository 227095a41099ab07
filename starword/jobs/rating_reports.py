"""Jobs that generate text rating reports from raw rating, user and movie files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starword.plans import rankings, rating_stats
from starword.plans.rating_steps import attach_titles
from starword.runtime.filesystem import check_paths, require_inputs
from starword.runtime.scratch import materialize, materialize_to_parquet
from starword.runtime.sizing import fits_broadcast
from starword.sources.sinks import (
    ReportLayout,
    filter_pending_outputs,
    write_outputs,
    write_report,
)
from starword.sources.text_files import (
    read_movies,
    read_ratings,
    read_reports,
    read_users,
)

# Output format of each report. Downstream consumers parse these lines, so they must not change.
MOVIE_LAYOUT = ReportLayout(
    "{title}\tAverageRating: {avg_rating:0.00} (TotalRatings: {total_ratings})",
    "movie_id",
)
GENRE_LAYOUT = ReportLayout(
    "{genre}\tAverageRating: {avg_rating:0.00} (TotalRatings: {total_ratings})", "genre"
)
GENDER_LAYOUT = ReportLayout(
    "{title}\tMale_Avg: {male_avg:0.00}, Female_Avg: {female_avg:0.00}", "movie_id"
)
AGE_GROUP_LAYOUT = ReportLayout(
    "{title}\t[0-18: {avg_0_18:0.00}, 18-35: {avg_18_35:0.00}, "
    "35-50: {avg_35_50:0.00}, 50+: {avg_50_plus:0.00}]",
    "movie_id",
)
TOP_MOVIE_LAYOUT = ReportLayout(
    "{title} is the highest rated movie with an average rating of {avg_rating:0.00} "
    "among movies with at least {min_count} ratings.",
    "movie_id",
)


def movie_report(
    spark: SparkSession, rating_files: Sequence[str], output: str, movie_file: str
) -> DataFrame:
    """Write each movie's mean rating and rating count, sorted by movie id."""
    check_paths(spark, [*rating_files, movie_file], output)
    ratings = read_ratings(spark, rating_files)
    movies = read_movies(spark, movie_file)
    return _emit_report(
        rating_stats.movie_rating_stats(ratings, movies), MOVIE_LAYOUT, output
    )


def genre_report(
    spark: SparkSession, rating_files: Sequence[str], output: str, movie_file: str
) -> DataFrame:
    """Write each genre's mean rating and rating count, sorted by genre."""
    check_paths(spark, [*rating_files, movie_file], output)
    ratings = read_ratings(spark, rating_files)
    movies = read_movies(spark, movie_file)
    return _emit_report(
        rating_stats.genre_rating_stats(ratings, movies), GENRE_LAYOUT, output
    )


def gender_report(
    spark: SparkSession,
    rating_files: Sequence[str],
    output: str,
    user_file: str,
    movie_file: str,
) -> DataFrame:
    """Write each movie's mean rating by gender, sorted by movie id."""
    check_paths(spark, [*rating_files, user_file, movie_file], output)
    input_tables = _read_input_tables(spark, rating_files, user_file, movie_file)
    return _emit_report(
        rating_stats.movie_rating_by_gender(*input_tables), GENDER_LAYOUT, output
    )


def age_group_report(
    spark: SparkSession,
    rating_files: Sequence[str],
    output: str,
    user_file: str,
    movie_file: str,
) -> DataFrame:
    """Write each movie's mean rating in four age groups, sorted by movie id."""
    check_paths(spark, [*rating_files, user_file, movie_file], output)
    input_tables = _read_input_tables(spark, rating_files, user_file, movie_file)
    return _emit_report(
        rating_stats.movie_rating_by_age_group(*input_tables), AGE_GROUP_LAYOUT, output
    )


def top_movie_report(
    spark: SparkSession,
    rating_files: Sequence[str],
    output: str,
    movie_file: str,
    *,
    min_count: int = 5,
) -> DataFrame:
    """Write a one-line report of the highest-rated movie with at least ``min_count`` ratings."""
    check_paths(spark, [*rating_files, movie_file], output)
    ratings = read_ratings(spark, rating_files)
    movies = read_movies(spark, movie_file)
    top_movie = rankings.top_rated_movie(ratings, movies, min_count)
    with_min_count = top_movie.withColumn("min_count", lit(min_count))
    return _emit_report(with_min_count, TOP_MOVIE_LAYOUT, output).drop("min_count")


def all_rating_reports(
    spark: SparkSession,
    rating_files: Sequence[str],
    output: str,
    user_file: str,
    movie_file: str,
) -> DataFrame:
    """Write the movie, genre, gender and age group reports from one pass over the ratings.

    A rerun with the same output skips completed reports and writes the rest. Returns the report
    lines as written.
    """
    require_inputs(spark, *rating_files, user_file, movie_file)
    ratings, users, movies = _read_input_tables(
        spark, rating_files, user_file, movie_file
    )
    breakdown = attach_titles(rating_stats.movie_breakdown(ratings, users), movies)
    with_age_means = breakdown.dropna("all", subset=list(rating_stats.AGE_MEANS))
    reports = {
        "movie": MOVIE_LAYOUT.lines(breakdown),
        "genre": GENRE_LAYOUT.lines(rating_stats.roll_up_by_genre(breakdown, movies)),
        "gender": GENDER_LAYOUT.lines(breakdown.filter(col("listed_ratings") > 0)),
        "age_group": AGE_GROUP_LAYOUT.lines(with_age_means),
    }
    write_outputs(filter_pending_outputs(reports, output), output, shared=[breakdown])
    return read_reports(spark, output, list(reports))


def _read_input_tables(
    spark: SparkSession, rating_files: Sequence[str], user_file: str, movie_file: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    ratings = read_ratings(spark, rating_files)
    users = read_users(spark, user_file)
    if not fits_broadcast(users):
        # Detecting skewed user keys takes an extra pass, so materialize to avoid reparsing the text.
        ratings = materialize_to_parquet(
            ratings.select("user_id", "movie_id", "rating")
        )
    return ratings, users, read_movies(spark, movie_file)


def _emit_report(result: DataFrame, layout: ReportLayout, output: str) -> DataFrame:
    """Materialize a result, write it as a report, and return it with its formatted lines."""
    result = materialize(result)
    write_report(result, layout, output)
    return layout.with_line(result)
