"""Streaming queries that run over a dataset's files until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import following
from starword.runtime.scratch import scratch_path
from starword.sources.dataset import Dataset


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each movie's mean rating and count from raw rating files."""
    input_dir, movies_dir = Dataset(spark, data_dir).unpack(
        "rating_lines", "movie_lines"
    )
    return following.follow_movie_ratings(
        spark, input_dir, scratch_path(spark, "live"), movies_dir
    )


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming ratings stream."""
    return following.follow_distinct_ratings(
        spark, *_stream_job_paths(spark, data_dir, "ratings")
    )


def stream_genre_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily rating counts and means per genre, by event time."""
    input_dir, output_dir = _stream_job_paths(spark, data_dir, "ratings")
    return following.follow_genre_days(spark, input_dir, output_dir, data_dir)


def stream_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each movie's mean rating by gender and age group."""
    input_dir, output_dir = _stream_job_paths(spark, data_dir, "ratings")
    return following.follow_segments(spark, input_dir, output_dir, data_dir)


def stream_current_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each movie's mean rating, using only the latest rating per user."""
    return following.follow_votes(spark, *_stream_job_paths(spark, data_dir, "ratings"))


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group each user's ratings into sessions."""
    return following.follow_sessions(
        spark, *_stream_job_paths(spark, data_dir, "ratings")
    )


def stream_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize raw review files as they arrive and append the words exactly once."""
    input_dir, stopwords_dir = Dataset(spark, data_dir).unpack(
        "review_lines", "stopwords"
    )
    return following.follow_review_words(
        spark, input_dir, scratch_path(spark, "live"), stopwords_dir
    )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the five most frequent positive and negative words per category."""
    input_dir, output_dir = _stream_job_paths(spark, data_dir, "reviews")
    return following.follow_top_words(spark, input_dir, output_dir, data_dir)


def stream_aspect_sentiment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track distinct positive and negative review counts per aspect, and the top aspects."""
    return following.follow_aspect_leaders(
        spark, *_stream_job_paths(spark, data_dir, "reviews")
    )


def _stream_job_paths(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str]:
    return Dataset(spark, data_dir).path(table), scratch_path(spark, "live")
