"""Queries that train models on historical data and return their results."""

from pyspark.sql import DataFrame, SparkSession

from starword.jobs import learning
from starword.models import meanings
from starword.runtime.scratch import scratch_path
from starword.sources.dataset import Dataset


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for held-out pairs, using learned user preferences."""
    return learning.train_taste_model(spark, data_dir, scratch_path(spark, "taste"))


def new_user_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for held-out users, using gender, age and occupation."""
    return learning.train_newcomer_model(
        spark, data_dir, scratch_path(spark, "newcomers")
    )


def personal_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies to each active user, excluding those they have already rated."""
    return learning.train_recommender(
        spark, data_dir, scratch_path(spark, "recommender")
    )


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into eight clusters based on the genres they rate."""
    return learning.cluster_users(spark, data_dir, scratch_path(spark, "clusters"))


def review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of held-out and unlabeled annotations."""
    return learning.train_sentiment_classifier(
        spark, data_dir, scratch_path(spark, "sentiment")
    )


def review_aspect_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual aspects for held-out reviews."""
    return learning.train_aspect_tagger(spark, data_dir, scratch_path(spark, "tagger"))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's weights over eight learned topics, with each topic's top words."""
    return learning.find_topics(spark, data_dir, scratch_path(spark, "topics"))


def related_words_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent word's five nearest neighbors by context similarity."""
    dataset = Dataset(spark, data_dir)
    return meanings.related_words(dataset.reviews, dataset.stopwords)
