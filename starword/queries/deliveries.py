"""Queries that run the report, load, audit and upsert jobs on a dataset's raw input files."""

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import loading, rating_reports, review_reports, upkeep
from starword.plans.audits import LINE_CHECKS
from starword.runtime.filesystem import glob, join_path
from starword.runtime.scratch import scratch_path
from starword.sources.dataset import Dataset


def movie_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average rating, rating count and formatted report line."""
    ratings_path, movies_path = Dataset(spark, data_dir).unpack(
        "rating_lines", "movie_lines"
    )
    return rating_reports.movie_report(
        spark, [ratings_path], scratch_path(spark, "report"), movies_path
    )


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's average rating, rating count and formatted report line."""
    ratings_path, movies_path = Dataset(spark, data_dir).unpack(
        "rating_lines", "movie_lines"
    )
    return rating_reports.genre_report(
        spark, [ratings_path], scratch_path(spark, "report"), movies_path
    )


def gender_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's male and female average ratings and formatted report line."""
    return rating_reports.gender_report(spark, *_rating_job_paths(spark, data_dir))


def age_group_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's average rating in four age groups and formatted report line."""
    return rating_reports.age_group_report(spark, *_rating_job_paths(spark, data_dir))


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie with at least five ratings and its formatted summary."""
    ratings_path, movies_path = Dataset(spark, data_dir).unpack(
        "rating_lines", "movie_lines"
    )
    return rating_reports.top_movie_report(
        spark, [ratings_path], scratch_path(spark, "report"), movies_path
    )


def all_rating_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four rating reports in one restartable run and return their output lines."""
    return rating_reports.all_rating_reports(spark, *_rating_job_paths(spark, data_dir))


def clean_review_tokens_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned tokens of the raw reviews, each with its review ID and labels."""
    return review_reports.clean_reviews(spark, *_review_job_paths(spark, data_dir))


def review_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent words and review counts per category and per aspect."""
    return review_reports.review_statistics_report(
        spark, *_review_job_paths(spark, data_dir)
    )


def aspect_sentiment_leaders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspects with the most negative and the most positive reviews."""
    (reviews_path,) = Dataset(spark, data_dir).unpack("review_lines")
    return review_reports.aspect_leaders_report(
        spark, reviews_path, scratch_path(spark, "reports")
    )


def sentiment_top_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category in positive and in negative annotations."""
    return review_reports.sentiment_words_report(
        spark, *_review_job_paths(spark, data_dir)
    )


def related_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per category."""
    return review_reports.related_words_report(
        spark, *_review_job_paths(spark, data_dir)
    )


def all_review_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight review reports in one restartable run and return their output lines."""
    return review_reports.all_review_reports(spark, *_review_job_paths(spark, data_dir))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files into a typed table."""
    input_paths = Dataset(spark, data_dir).unpack("rating_lines")
    return loading.load_ratings(spark, input_paths, scratch_path(spark, "ratings"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw movie catalog into a table with one row per movie."""
    (input_path,) = Dataset(spark, data_dir).unpack("movie_lines")
    return loading.load_movies(spark, input_path, scratch_path(spark, "movies"))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw user file into a table with one row per user."""
    (input_path,) = Dataset(spark, data_dir).unpack("user_lines")
    return loading.load_users(spark, input_path, scratch_path(spark, "users"))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review file into a table of annotations."""
    (input_path,) = Dataset(spark, data_dir).unpack("review_lines")
    return loading.load_reviews(spark, input_path, scratch_path(spark, "reviews"))


def malformed_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that the jobs drop or parse incorrectly, each with a reason."""
    dataset = Dataset(spark, data_dir)
    lines_by_source = {source: dataset.table(source) for source in LINE_CHECKS}
    return loading.quarantine_lines(lines_by_source, scratch_path(spark, "audit"))


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming movie catalog into the stored catalog and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_path(spark, "catalog")
    upkeep.start_catalog(spark, data_dir, table_path)
    return upkeep.merge_catalog(
        spark, *dataset.unpack("movie_lines"), table_path, "delivery"
    )


def current_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming shards one at a time and return the latest rating per user and movie."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_path(spark, "current_ratings")
    upkeep.start_current_ratings(spark, data_dir, table_path)
    shard_paths = glob(spark, join_path(*dataset.unpack("rating_lines"), "shard=*"))
    for batch_number, shard_path in enumerate(shard_paths, 1):
        upkeep.merge_current_ratings(
            spark, [shard_path], table_path, f"delivery-{batch_number}"
        )
    return upkeep.current_ratings_table(spark, table_path).read()


def movie_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-movie totals shard by shard, running the update twice to exercise idempotency."""
    table_path = scratch_path(spark, "movie_totals")
    upkeep.update_movie_totals(spark, data_dir, table_path)
    return upkeep.update_movie_totals(spark, data_dir, table_path)


def word_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per category before and after merging the incoming reviews."""
    dataset = Dataset(spark, data_dir)
    table_path = scratch_path(spark, "word_counts")
    upkeep.start_word_counts(spark, data_dir, table_path)
    input_paths = dataset.unpack("review_lines", "stopwords")
    return upkeep.merge_word_counts(spark, *input_paths, table_path, "delivery")


def _rating_job_paths(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], str, str, str]:
    dataset = Dataset(spark, data_dir)
    ratings_path, users_path, movies_path = dataset.unpack(
        "rating_lines", "user_lines", "movie_lines"
    )
    return [ratings_path], scratch_path(spark, "reports"), users_path, movies_path


def _review_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    reviews_path, stopwords_path = Dataset(spark, data_dir).unpack(
        "review_lines", "stopwords"
    )
    return reviews_path, stopwords_path, scratch_path(spark, "reports")
