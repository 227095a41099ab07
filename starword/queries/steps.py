"""Queries that expose individual report steps, for tracing a metric back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starword.functions.people import gender_code
from starword.jobs.rating_reports import MOVIE_LAYOUT
from starword.operators import aggregates, ranking, rows
from starword.plans import rating_stats, rating_steps, review_labels, review_words
from starword.runtime.scratch import scratch_path
from starword.sources import records, sinks, text_files
from starword.sources.dataset import Dataset


def delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from the raw input files, as the reports do."""
    return text_files.read_ratings(
        spark, Dataset(spark, data_dir).unpack("rating_lines")
    )


def delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog from the raw input file, as the reports do."""
    return text_files.read_movies(
        spark, *Dataset(spark, data_dir).unpack("movie_lines")
    )


def delivered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users from the raw input file, as the reports do."""
    return text_files.read_users(spark, *Dataset(spark, data_dir).unpack("user_lines"))


def delivered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annotations from the raw input file, as the reports do."""
    return text_files.read_reviews(
        spark, *Dataset(spark, data_dir).unpack("review_lines")
    )


def valid_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number, movie ID and rating of each raw line the rating reports accept."""
    ratings = records.parse_ratings(Dataset(spark, data_dir).table("rating_lines"))
    return ratings.select("line_no", "movie_id", "rating")


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored ratings with the parsed raw ratings, keeping duplicates."""
    dataset = Dataset(spark, data_dir)
    parsed_ratings = records.parse_ratings(
        dataset.table("rating_lines").drop("line_no")
    )
    return rows.union_shards(dataset.ratings, parsed_ratings)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored catalog record for each movie."""
    movies = Dataset(spark, data_dir).table("movies")
    return aggregates.last_record_per_key(movies, "movie_id", "line_no")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per entry."""
    return rating_steps.explode_genres(
        rating_steps.genre_lists(Dataset(spark, data_dir).movies)
    )


def user_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's age and age group."""
    users = rating_steps.bucket_ages(Dataset(spark, data_dir).users)
    return users.select("user_id", "age", "age_group")


def ratings_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with the user's gender and age, dropping ratings from unknown users."""
    dataset = Dataset(spark, data_dir)
    demographics = dataset.users.select("user_id", "gender", "age")
    return rating_steps.enrich_ratings(dataset.ratings, demographics, "user_id")


def user_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of each user's ratings."""
    ratings = rating_steps.filter_ratings_with_user(Dataset(spark, data_dir).ratings)
    return aggregates.mean_and_count(ratings, ["user_id"])


def busy_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating totals of users with more than 20 ratings."""
    return rows.filter_above(user_rating_totals(spark, data_dir), "total_ratings", 20)


def user_favourite_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five top-rated movies."""
    user_movie_ratings = rating_steps.mean_rating_per_pair(
        Dataset(spark, data_dir).ratings
    )
    return ranking.top_k_per_group(
        user_movie_ratings, ["user_id"], "rating", 5, "movie_id"
    )


def occupation_rating_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by gender for each occupation."""
    dataset = Dataset(spark, data_dir)
    ratings = rating_steps.filter_valid_ratings(dataset.ratings)
    enriched_ratings = rating_steps.enrich_ratings(ratings, dataset.users, "user_id")
    gender = gender_code(col("gender"))
    gender_conditions = {
        name: gender == code for name, code in rating_stats.GENDER_MEANS.items()
    }
    return aggregates.segment_means(enriched_ratings, ["occupation"], gender_conditions)


def movie_totals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-movie rating totals, sorted by the report key."""
    return MOVIE_LAYOUT.order_by_key(_movie_totals(spark, data_dir))


def movie_totals_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-movie rating totals, sorted by descending rating count."""
    return ranking.order_by_count(
        _movie_totals(spark, data_dir), "total_ratings", "movie_id"
    )


def titled_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-movie rating totals with the titles used in the reports."""
    movies = Dataset(spark, data_dir).movies
    return rating_steps.attach_titles(_movie_totals(spark, data_dir), movies)


def highest_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rating count across all movies."""
    return aggregates.global_max(_movie_totals(spark, data_dir), "total_ratings")


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating totals of the most rated movie, including ties."""
    return ranking.rows_at_max(_movie_totals(spark, data_dir), "total_ratings")


def annotation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annotations without the review text, for use where the text cannot be shared."""
    reviews = Dataset(spark, data_dir).reviews
    return reviews.select(
        col("id").alias("review_id"), "category", "aspect", "sentiment"
    )


def distinct_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of review and labels."""
    return review_labels.distinct_annotations(Dataset(spark, data_dir).reviews)


def negative_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotations with negative sentiment."""
    return review_labels.filter_sentiment(
        Dataset(spark, data_dir).reviews, review_labels.NEGATIVE
    )


def reviews_per_aspect_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviews per aspect and sentiment, including misspelled labels."""
    reviews = Dataset(spark, data_dir).reviews
    return review_labels.count_distinct_reviews(reviews, ["aspect", "sentiment"])


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each annotation, before stop word removal."""
    return review_words.tokenize_reviews(Dataset(spark, data_dir).review_texts)


def tokens_per_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens across each review's annotations."""
    tokens = review_words.split_reviews(Dataset(spark, data_dir).review_texts)
    return (
        review_words.drop_empty_tokens(tokens)
        .groupBy("id")
        .count()
        .toDF("id", "num_tokens")
    )


def words_per_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's tokens after stop word removal."""
    stopwords = Dataset(spark, data_dir).stopwords
    words = review_words.remove_stopwords(review_tokens(spark, data_dir), stopwords)
    return words.groupBy("id").count().toDF("id", "num_words")


def removed_tokens_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that the stop word file removes from each category."""
    stopwords = text_files.read_stopwords(
        spark, *Dataset(spark, data_dir).unpack("stopwords")
    )
    removed_tokens = review_words.keep_stopwords(
        review_tokens(spark, data_dir), stopwords
    )
    return removed_tokens.groupBy("category").count().toDF("category", "tokens_removed")


def category_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full per-category word counts from which the top words are selected."""
    dataset = Dataset(spark, data_dir)
    words = review_words.clean_review_tokens(dataset.review_texts, dataset.stopwords)
    return aggregates.count_occurrences(words, ["category", "word"])


def printed_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie report for the stored ratings and return its output lines."""
    dataset = Dataset(spark, data_dir)
    path = scratch_path(spark, "report")
    stats = rating_stats.movie_rating_stats(dataset.ratings, dataset.movies)
    sinks.write_report(stats, MOVIE_LAYOUT, path)
    return text_files.renumber_lines(text_files.read_output_lines(spark, path))


def printed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored annotations in the review file format and return the output lines."""
    path = scratch_path(spark, "reviews")
    sinks.write_delimited(Dataset(spark, data_dir).reviews, path)
    return text_files.read_output_lines(spark, path).select("line")


def printed_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category and aspect reports for the stored reviews and return the output lines."""
    annotations = distinct_annotations(spark, data_dir)
    output_dir = scratch_path(spark, "reports")
    reports = {
        "category": sinks.to_delimited_lines(
            review_labels.reviews_per_category(annotations)
        ),
        "aspect": sinks.to_delimited_lines(
            review_labels.reviews_per_aspect(annotations)
        ),
    }
    sinks.write_outputs(reports, output_dir, shared=[annotations])
    return text_files.read_reports(spark, output_dir, list(reports))


def _movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_steps.movie_totals(Dataset(spark, data_dir).ratings)
