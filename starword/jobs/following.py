"""Jobs that run a streaming query over an input directory.

Without ``every``, a job processes the available files and exits, which suits scheduled runs. With
a trigger interval such as ``1 minute`` it keeps running. In both modes the next run resumes where
the last one stopped. Movies and users are materialized once per run, not once per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from starword.runtime.filesystem import require_inputs
from starword.runtime.scratch import materialize_to_parquet
from starword.sources.dataset import SCHEMAS, Dataset
from starword.sources.text_files import read_movies, read_stopwords
from starword.streaming import ratings, reviews
from starword.streaming.runner import read_text_stream, read_parquet_stream


def follow_movie_ratings(
    spark: SparkSession,
    inbox: str,
    output: str,
    movie_file: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain each movie's mean rating and rating count from a stream of raw rating files."""
    require_inputs(spark, inbox, movie_file)
    lines = read_text_stream(spark, inbox)
    movies = materialize_to_parquet(read_movies(spark, movie_file))
    return ratings.movie_rating_stats(lines, movies, output, every).wait()


def follow_distinct_ratings(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Deduplicate a stream of Parquet ratings and append them to a table."""
    return ratings.distinct_ratings(
        _read_table_stream(spark, inbox, "ratings"), output, every
    ).wait()


def follow_genre_days(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain daily rating counts and means per genre from a stream of Parquet ratings."""
    stream = _read_table_stream(spark, inbox, "ratings")
    movies = materialize_to_parquet(Dataset(spark, data_dir).movies)
    return ratings.genre_daily_ratings(stream, movies, output, every).wait()


def follow_segments(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain each movie's mean by gender and age group from a stream of Parquet ratings."""
    stream = _read_table_stream(spark, inbox, "ratings")
    users = materialize_to_parquet(Dataset(spark, data_dir).users)
    return ratings.segment_ratings(stream, users, output, every).wait()


def follow_votes(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Maintain each movie's mean from a stream of Parquet ratings, counting one rating per user."""
    return ratings.current_movie_ratings(
        _read_table_stream(spark, inbox, "ratings"), output, every
    ).wait()


def follow_sessions(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Sessionize a stream of Parquet ratings by user."""
    return ratings.rating_sessions(
        _read_table_stream(spark, inbox, "ratings"), output, every
    ).wait()


def follow_review_words(
    spark: SparkSession,
    inbox: str,
    output: str,
    stopword_file: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Clean and tokenize a stream of raw review files, and append the tokens to a table."""
    require_inputs(spark, inbox, stopword_file)
    lines = read_text_stream(spark, inbox)
    stopwords = read_stopwords(spark, stopword_file)
    return reviews.review_tokens(lines, stopwords, output, every).wait()


def follow_top_words(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain each category's top positive and negative words from a stream of Parquet reviews."""
    stream = _read_table_stream(spark, inbox, "reviews")
    stopwords = Dataset(spark, data_dir).stopwords
    return reviews.top_words(stream, stopwords, output, every).wait()


def follow_aspect_leaders(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> DataFrame:
    """Maintain review counts per aspect and the top aspects from a stream of Parquet reviews."""
    stream = _read_table_stream(spark, inbox, "reviews")
    return reviews.aspect_sentiment_leaders(stream, output, every).wait()


def _read_table_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    require_inputs(spark, inbox)
    return read_parquet_stream(spark, inbox, SCHEMAS[table])
