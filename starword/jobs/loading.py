"""Jobs that ingest raw text files into typed Parquet tables and quarantine malformed lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starword.functions.movies import genre_entries
from starword.plans.audits import malformed_lines
from starword.plans.rating_steps import bucket_ages
from starword.runtime.filesystem import check_paths, join_path
from starword.sources import text_files
from starword.sources.sinks import write_delimited, write_table


def load_ratings(
    spark: SparkSession, rating_files: Sequence[str], output: str
) -> DataFrame:
    """Write the valid lines of any number of rating files as one ratings table."""
    check_paths(spark, rating_files, output)
    return write_table(text_files.read_ratings(spark, rating_files), output)


def load_movies(spark: SparkSession, movie_file: str, output: str) -> DataFrame:
    """Write the catalogue as a table with one row per movie and its genres as an array."""
    check_paths(spark, [movie_file], output)
    movies = text_files.read_movies(spark, movie_file)
    return write_table(
        movies.withColumn("genres", genre_entries(col("genres"))), output
    )


def load_users(spark: SparkSession, user_file: str, output: str) -> DataFrame:
    """Write the user file as a table with one row per user and a derived age group."""
    check_paths(spark, [user_file], output)
    users = bucket_ages(text_files.read_users(spark, user_file))
    columns = ["user_id", "gender", "age", "age_group", "occupation", "zip"]
    return write_table(users.select(*columns), output)


def load_reviews(spark: SparkSession, review_file: str, output: str) -> DataFrame:
    """Write the review file as a table of annotations."""
    check_paths(spark, [review_file], output)
    return write_table(text_files.read_reviews(spark, review_file), output)


def audit_delivery(
    spark: SparkSession,
    rating_files: Sequence[str],
    output: str,
    user_file: str,
    movie_file: str,
    review_file: str,
) -> DataFrame:
    """Quarantine the input lines that the jobs would drop or misparse, with their reasons.

    Line numbers continue across the rating files, in file name order.
    """
    check_paths(spark, [*rating_files, user_file, movie_file, review_file], output)
    paths = {
        "rating_lines": rating_files,
        "movie_lines": movie_file,
        "user_lines": user_file,
        "review_lines": review_file,
    }
    lines = {
        source: text_files.read_numbered_lines(spark, path)
        for source, path in paths.items()
    }
    return quarantine_lines(lines, output)


def quarantine_lines(
    lines_by_source: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Write malformed lines to ``quarantine`` and counts by source and reason to ``counts``."""
    malformed = write_table(
        malformed_lines(lines_by_source), join_path(output, "quarantine")
    )
    counts = malformed.groupBy("source", "reason").count().orderBy("source", "reason")
    write_delimited(counts, join_path(output, "counts"))
    return malformed
