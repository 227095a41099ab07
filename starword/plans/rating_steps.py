"""Filters, aggregations and dimension lookups shared by the rating analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, explode, sort_array

from starword.functions.movies import display_title, genre_entries
from starword.functions.parsing import is_finite
from starword.functions.people import AGE_BOUNDS, age_group, gender_code
from starword.functions.times import is_valid_timestamp, utc_date
from starword.operators.aggregates import mean_and_count
from starword.operators.joins import lookup_join

# Default labels for users who are in neither gender group or have no age.
SEGMENT_FALLBACKS = {"gender": "other", "age_group": "unknown"}


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with a non-null ``movie_id`` and a finite value.

    Values are not range-checked and duplicates are preserved.
    """
    return ratings.filter(col("movie_id").isNotNull() & is_finite(col("rating")))


def filter_ratings_with_user(ratings: DataFrame) -> DataFrame:
    """Keep valid ratings with a non-null ``user_id``."""
    return filter_valid_ratings(ratings).filter(col("user_id").isNotNull())


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Keep valid ratings with a valid timestamp and add its UTC date as ``rating_date``."""
    timestamped = filter_valid_ratings(ratings).filter(is_valid_timestamp(col("ts")))
    return timestamped.withColumn("rating_date", utc_date(col("ts")))


def distinct_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs among valid ratings."""
    return filter_ratings_with_user(ratings).select("user_id", "movie_id").distinct()


def mean_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return one ``rating`` per user and movie, averaging repeat ratings."""
    grouped = filter_ratings_with_user(ratings).groupBy("user_id", "movie_id")
    return grouped.agg(avg("rating").alias("rating"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return the count, sum and average of valid ratings per movie."""
    return mean_and_count(filter_valid_ratings(ratings), ["movie_id"])


def enrich_ratings(
    ratings: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Join ratings to a user or movie dimension table, dropping unmatched ratings."""
    return lookup_join(ratings, dimension, [join_key])


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` after ``movie_id`` in aggregated rows, keeping rows not in ``movies``."""
    columns: list = list(df.columns)
    title = display_title(col("movie_id"), col("title")).alias("title")
    columns.insert(columns.index("movie_id") + 1, title)
    return df.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        *columns
    )


def genre_lists(movies: DataFrame, distinct: bool = False) -> DataFrame:
    """Return each ``movie_id`` with a ``genres`` array, deduplicated and sorted if ``distinct``."""
    genres = genre_entries(col("genres"))
    if distinct:
        genres = sort_array(array_distinct(genres))
    return movies.select("movie_id", genres.alias("genres"))


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the ``genres`` array into one row per ``genre``."""
    return df.withColumn("genre", explode("genres")).drop("genres")


def join_genres(df: DataFrame, movies: DataFrame, distinct: bool = False) -> DataFrame:
    """Join aggregated rows to their movie's genres and explode them, dropping unmatched rows."""
    return explode_genres(df.join(genre_lists(movies, distinct), "movie_id"))


def bucket_ages(users: DataFrame, bounds: Sequence[int] = AGE_BOUNDS) -> DataFrame:
    """Add an ``age_group`` column, which is null when the age is missing."""
    return users.withColumn("age_group", age_group(col("age"), bounds))


def user_segments(users: DataFrame) -> DataFrame:
    """Return ``user_id``, normalized ``gender`` (``M``, ``F`` or null) and ``age_group``."""
    gender = gender_code(col("gender")).alias("gender")
    return bucket_ages(users).select("user_id", gender, "age_group")
